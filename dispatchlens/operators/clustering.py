"""k-means of call locations, iterated to an exact fixed point.

Points are the distinct grid positions weighted by their calls, so each
iteration scans one row per position.  Spark ML's k-means|| picks the
starting centers; exact Lloyd iterations then run as Spark jobs until the
centers stop changing: each point goes to its nearest center (the k centers
are a handful of literals in the expression) and each center moves to the
weighted mean of its members.  An emptied cluster is restarted at the point
farthest from its center.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"


def grid_points(raw: DataFrame) -> DataFrame:
    """Distinct (x, y) positions with all-digit coordinates, weighted by rows."""
    ok = F.col("GEO_CD_X").rlike(DIGITS) & F.col("GEO_CD_Y").rlike(DIGITS)
    return (
        raw.where(ok)
        .groupBy(F.col("GEO_CD_X").cast("double").alias("x"), F.col("GEO_CD_Y").cast("double").alias("y"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _nearest(centers: list[tuple[float, float]]) -> Column:
    dists = [
        F.struct(
            ((F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2).alias("d"),
            F.lit(j).alias("j"),
        )
        for j, (cx, cy) in enumerate(centers)
    ]
    return F.array_min(F.array(*dists))


def _means(points: DataFrame, centers) -> dict[int, tuple[float, float, int]]:
    assigned = points.withColumn("_near", _nearest(centers))
    rows = (
        assigned.groupBy(F.col("_near.j").alias("j"))
        .agg(
            # exact sums: the means don't depend on the order of merging
            *(
                (F.sum((F.col(c) * F.col("w")).cast("decimal(38,0)")).cast("double") / F.sum("w")).alias(f"c{c}")
                for c in ("x", "y")
            ),
            F.sum("w").alias("n"),
        )
        .collect()
    )
    return {r["j"]: (r["cx"], r["cy"], r["n"]) for r in rows}


def kmeans_fixed_point(points: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 1000):
    """Centers and member counts of a k-means fixed point of weighted points.

    Returns (centers, members); k is reduced to the number of distinct points
    when there are fewer.
    """
    n_distinct = points.count()
    k = min(k, n_distinct)
    if k == 0:
        return [], []
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    init = KMeans(k=k, seed=seed, weightCol="w", featuresCol="features", maxIter=20).fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in init.clusterCenters()]
    for _ in range(max_iter):
        means = _means(points, centers)
        new = []
        for j in range(len(centers)):
            if j in means:
                new.append((means[j][0], means[j][1]))
            else:
                far = (
                    points.withColumn("_near", _nearest(centers))
                    .orderBy(F.desc("_near.d"), "x", "y")
                    .select("x", "y")
                    .first()
                )
                new.append((far["x"], far["y"]))
        if new == centers:
            break
        centers = new
    else:
        raise RuntimeError(f"k-means reached no fixed point in {max_iter} steps")
    means = _means(points, centers)
    members = [int(means[j][2]) if j in means else 0 for j in range(len(centers))]
    return centers, members
