"""Held-out quality of the response models."""

import numpy as np
import pandas as pd

from dispatchlens.plans import models as PM
from dispatchlens.operators import models as MD
from dispatchlens.operators.features import curate
from dispatchlens.sources.tables import incidents_raw


def _auc(y, p):
    r = pd.Series(p).rank().values
    n1 = y.sum()
    n0 = len(y) - n1
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_classifier_and_regressor(spark, data_root):
    d = f"{data_root}/sf0.01"
    train = curate(incidents_raw(spark, d)).where(~MD.is_test_row()).toPandas()
    c = PM.slow_response_classifier(spark, d).toPandas()
    assert len(c) >= 2000 and c.slow_probability.between(0, 1).all()
    y = c.slow_response.values
    p = c.slow_probability.clip(1e-12, 1 - 1e-12).values
    base = train.slow_response.mean()
    ll = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    ll0 = -np.mean(y * np.log(base) + (1 - y) * np.log(1 - base))
    assert _auc(y, p) >= 0.68 and ll <= 0.97 * ll0
    r = PM.response_time_regressor(spark, d).toPandas()
    med = train.response_time_mins.median()
    assert (r.predicted_mins >= 0).all()
    assert np.mean(np.abs(r.predicted_mins - r.response_time_mins)) <= 0.95 * np.mean(
        np.abs(med - r.response_time_mins)
    )
