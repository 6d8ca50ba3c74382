"""K-means clustering with stable cluster numbering and cost summaries.

Spark ML's k-means (k-means|| initialisation, distributed Lloyd iterations)
fits the centres.  Centres are then renumbered by ascending coordinates so
reports do not depend on initialisation order, and every row is assigned to
its nearest final centre with array expressions (ties go to the lower
cluster).  The centres are k x d numbers, a literal in the plan.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_kmeans(df: DataFrame, k: int = 3, max_iter: int = 20, tol: float = 1e-4,
               seed: int = 42, features: str = "features"):
    """Fit k-means on a vector column."""
    return KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol=features).fit(df)


def ordered_centres(model) -> list[list[float]]:
    """Centres sorted by first coordinate, then the following ones."""
    return sorted([[float(x) for x in c] for c in model.clusterCenters()])


def assign_nearest(df: DataFrame, centres: list[list[float]], array_col: str = "features") -> DataFrame:
    """Add ``cluster`` (index into ``centres``) and squared ``distance`` to it."""
    lits = [F.array(*[F.lit(x) for x in c]) for c in centres]
    dists = F.array(*[
        F.aggregate(F.zip_with(F.col(array_col), c, lambda a, b: (a - b) * (a - b)),
                    F.lit(0.0), lambda acc, x: acc + x)
        for c in lits])
    best = F.array_min(F.col("_d"))
    return (df.withColumn("_d", dists)
            .withColumn("cluster", (F.array_position(F.col("_d"), best) - 1).cast("int"))
            .withColumn("distance", best)
            .drop("_d"))


def cluster_summary(spark: SparkSession, assigned: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Per cluster: size, centre and within-cluster sum of squared distances."""
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.sum("distance").alias("cost"))
    centre_rows = spark.createDataFrame([(i, c) for i, c in enumerate(centres)],
                                        "cluster int, center array<double>")
    return (centre_rows.join(sizes, "cluster", "left")
            .select("cluster", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "center", F.coalesce("cost", F.lit(0.0)).alias("cost")))
