"""Models trained on curated calls and k-means of call locations.

Trained models are stored under the session's shared folder for later
scoring.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from dispatchlens.functions.missing import is_null_or_empty
from dispatchlens.functions.parsing import strict_stamp_seconds
from dispatchlens.operators import models as MD
from dispatchlens.operators.clustering import grid_points, kmeans_fixed_point
from dispatchlens.operators.cleaning import drop_missing_required
from dispatchlens.operators.features import curate, with_calendar_features
from dispatchlens.sources.tables import incidents_raw, new_run_dir


def _trained(fit, rows: DataFrame, name: str) -> PipelineModel | None:
    """Train a model, store it and return the stored copy; None without rows.

    The copy carries no training summary (a fitted model's summary holds the session,
    and scoring would otherwise ship it with every task)."""
    if rows.isEmpty():
        return None
    path = f"{new_run_dir(rows.sparkSession, 'models')}/{name}"
    fit(rows).write().save(path)
    return PipelineModel.load(path)


def slow_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The stored model of slow responses, trained on every curated call."""
    return _trained(MD.fit_slow_classifier, curate(incidents_raw(spark, data_dir)), "slow_classifier_all")


def _split(spark: SparkSession, data_dir: str):
    curated = curate(incidents_raw(spark, data_dir))
    return curated.where(~MD.is_test_row()), curated.where(MD.is_test_row())


def slow_response_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on calls whose id does not end in 0 or 1, score those that do."""
    train, test = _split(spark, data_dir)
    model = _trained(MD.fit_slow_classifier, train, "slow_classifier")
    return MD.slow_probability(model, test).select("CAD_EVNT_ID", "slow_response", "slow_probability")


def response_time_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a response-minutes model on the same split; predict held-out rows."""
    train, test = _split(spark, data_dir)
    model = _trained(MD.fit_response_regressor, train, "response_regressor")
    return MD.predicted_minutes(model, test).select("CAD_EVNT_ID", "response_time_mins", "predicted_mins")


def score_missing_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a slow response for dispatched calls with no arrival."""
    model = slow_model(spark, data_dir)
    pending = with_calendar_features(
        drop_missing_required(incidents_raw(spark, data_dir)).where(
            strict_stamp_seconds("DISP_TS").isNotNull() & is_null_or_empty("ARRIVD_TS")
        )
    )
    return MD.slow_probability(model, pending).select("CAD_EVNT_ID", "BORO_NM", "TYP_DESC", "slow_probability")


def incident_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight spatial clusters of call positions (a k-means fixed point)."""
    points = grid_points(incidents_raw(spark, data_dir)).checkpoint()
    centers, members = kmeans_fixed_point(points, k=8)
    rows = [(j, cx, cy, m) for j, ((cx, cy), m) in enumerate(zip(centers, members))]
    return spark.createDataFrame(
        rows, "cluster_id int, center_x double, center_y double, members bigint"
    ).orderBy("cluster_id")
