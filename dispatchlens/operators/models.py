"""Models of response speed from call attributes (pyspark.ml).

Only attributes known when a call is dispatched are features: area, type,
crime-in-progress class, precinct, patrol area, radio code, hour, weekday
and the night and weekend flags; never response, dispatch, arrival or
closing times.  Categories are one-hot encoded by hashing into a fixed-size
sparse vector (``FeatureHasher``): no list of category values is collected
on the driver however many spellings the data holds, and values never seen
in training simply land in their own hashed slot, so every row is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.schema import MODEL_CATEGORICAL, SLOW_RESPONSE_MINS

# hour and weekday are treated as categories: their effect is not linear
CATEGORICAL = MODEL_CATEGORICAL + ["hour_of_day", "day_of_week"]
NUMERIC = ["is_night", "is_weekend"]


def model_frame(df: DataFrame) -> DataFrame:
    """Feature columns as tagged strings ('v:<value>', or 'null') plus the
    numeric flags; tags keep category names non-empty and NULL distinct."""
    cats = [
        F.coalesce(F.concat(F.lit("v:"), F.col(c).cast("string")), F.lit("null")).alias(f"f_{c}")
        for c in CATEGORICAL
    ]
    nums = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"n_{c}") for c in NUMERIC]
    return df.select("*", *cats, *nums)


def is_test_row(id_col: str = "CAD_EVNT_ID"):
    """Held-out rows: ids ending in the digit 0 or 1."""
    return F.substring(F.col(id_col), -1, 1).isin("0", "1")


HASH_FEATURES = 1 << 18

# Answers of a model that had no rows to learn from.
UNKNOWN_PROBABILITY = 0.5
UNKNOWN_MINUTES = float(SLOW_RESPONSE_MINS)


def _features():
    """Tagged category strings and the numeric flags, hashed together."""
    return [
        FeatureHasher(
            inputCols=[f"f_{c}" for c in CATEGORICAL] + [f"n_{c}" for c in NUMERIC],
            outputCol="features",
            numFeatures=HASH_FEATURES,
        )
    ]


def fit_slow_classifier(train: DataFrame, reg: float = 0.001) -> PipelineModel:
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg, maxIter=100)
    data = model_frame(train).withColumn("label", F.col("slow_response").cast("double"))
    return Pipeline(stages=_features() + [lr]).fit(data)


def slow_probability(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """rows plus slow_probability in [0, 1]; without a model, it is undecided."""
    if model is None:
        return rows.withColumn("slow_probability", F.lit(UNKNOWN_PROBABILITY))
    scored = model.transform(model_frame(rows))
    return scored.withColumn("slow_probability", vector_to_array("probability")[1])


def weekly_quality(outcomes: DataFrame) -> DataFrame:
    """How well slow_probability told slow calls from others, per week of broker_ts.

    Calls with equal scores are counted together first.  ``auc`` is the share of pairs of a
    slow and another call in which the slow one scored higher, equal scores counting half.
    """
    week = F.date_trunc("week", "broker_ts").cast("date").alias("week_start")
    ties = outcomes.groupBy(week, "slow_probability").agg(F.count(F.lit(1)).alias("calls"), F.sum("slow_response").alias("slow"))
    others = F.col("calls") - F.col("slow")
    below = F.sum(others).over(Window.partitionBy("week_start").orderBy("slow_probability")) - others
    ties = ties.withColumn("won", F.col("slow") * (below + others / 2))
    slow, fast = F.sum("slow"), F.sum(others)
    return ties.groupBy("week_start").agg(
        F.sum("calls").alias("calls"),
        slow.cast("long").alias("slow_count"),
        F.sum(F.col("calls") * F.col("slow_probability")).alias("expected_slow"),
        F.when((slow > 0) & (fast > 0), F.sum("won") / (slow.cast("double") * fast)).alias("auc"),
    )


def fit_response_regressor(train: DataFrame, reg: float = 0.001) -> PipelineModel:
    """Linear model of log response minutes: its prediction estimates the
    conditional median, which is what absolute error rewards."""
    lin = LinearRegression(labelCol="label", featuresCol="features", regParam=reg, maxIter=100)
    data = model_frame(train).withColumn("label", F.log(F.col("response_time_mins")))
    return Pipeline(stages=_features() + [lin]).fit(data)


def predicted_minutes(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """rows plus predicted_mins; without a model, the limit of a slow response."""
    if model is None:
        return rows.withColumn("predicted_mins", F.lit(UNKNOWN_MINUTES))
    scored = model.transform(model_frame(rows))
    return scored.withColumn("predicted_mins", F.greatest(F.exp(F.col("prediction")), F.lit(0.0)))
