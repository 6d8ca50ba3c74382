"""Weibull accelerated-failure-time survival models.

The model is ``ln T = b + x.beta + sigma * W`` with W standard
minimum-extreme-value; rows with censor 1 (event observed) contribute the
density and censored rows the survival probability.  Fitting is Spark ML's
distributed L-BFGS (``AFTSurvivalRegression``): each iteration is one
aggregation over the data, and only the parameter vector reaches the driver.

The prediction ``exp(b + x.beta)`` is the scale of the lifetime
distribution, neither its mean nor its median; quantile p is
``prediction * (-ln(1 - p)) ** sigma``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators.ranking import pair_wins, running_totals


def aft_estimator(max_iter: int = 100, tol: float = 1e-6,
                  quantiles: Sequence[float] | None = None,
                  features_col: str = "features", label_col: str = "label",
                  censor_col: str = "censor") -> AFTSurvivalRegression:
    """The survival estimator with library defaults (100 iterations, tolerance 1e-6)."""
    est = AFTSurvivalRegression(featuresCol=features_col, labelCol=label_col,
                                censorCol=censor_col, maxIter=max_iter, tol=tol)
    if quantiles is not None:
        est = est.setQuantileProbabilities(list(quantiles)).setQuantilesCol("quantiles")
    return est


def fit_aft(df: DataFrame, max_iter: int = 100, tol: float = 1e-6,
            quantiles: Sequence[float] | None = None, **cols) -> AFTSurvivalRegressionModel:
    """Fit the Weibull AFT model; labels must be positive."""
    return aft_estimator(max_iter, tol, quantiles, **cols).fit(df)


def survival_quantiles(model: AFTSurvivalRegressionModel, df: DataFrame,
                       probabilities: Sequence[float]) -> DataFrame:
    """Score rows with prediction and quantiles in the order requested."""
    scorer = model.copy().setQuantileProbabilities(list(probabilities)).setQuantilesCol("quantiles")
    return (scorer.transform(df)
            .withColumn("quantiles", vector_to_array("quantiles")))


def aft_parameter_table(spark: SparkSession, model: AFTSurvivalRegressionModel,
                        feature_names: Sequence[str]) -> DataFrame:
    """One row per parameter: each feature, intercept and scale (sigma)."""
    rows = [(name, float(v)) for name, v in zip(feature_names, model.coefficients.toArray())]
    rows += [("intercept", float(model.intercept)), ("scale", float(model.scale))]
    return spark.createDataFrame(rows, "term string, value double")


def closure_risk(age: Column, prediction: Column, scale: float, horizon: float) -> Column:
    """Probability that a lifetime ends within ``horizon``, given that it has lasted for ``age``."""
    hazard = lambda t: F.pow(t / prediction, F.lit(1 / scale))
    return -F.expm1(hazard(age) - hazard(age + horizon))


def survival_curve(rows: DataFrame, lifetime: str, closed: str) -> DataFrame:
    """Kaplan-Meier estimate: one row per lifetime at which an end was seen (``closed`` = 1).

    Rows with ``closed`` = 0 were still alive at their lifetime.  Rows are first counted per lifetime; the running
    counts and the running product (a sum of logarithms) need no window over the whole table.
    """
    ages = rows.groupBy(lifetime).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(closed) == 1).alias("n_closed"))
    ages = ages.withColumn("_from_last", -F.col(lifetime))
    at_risk = running_totals(ages, ["_from_last"], later="n").withColumn("n_at_risk", F.col("later") + F.col("n"))
    # nobody is at risk after the point where all close, so the logarithm of zero is never added to another
    share = F.col("n_closed") / F.col("n_at_risk")
    ends = at_risk.where("n_closed > 0").withColumn("_log", F.when(share < 1, F.log1p(-share)).otherwise(0.0))
    survival = F.when(share < 1, F.exp(F.col("_before") + F.col("_log"))).otherwise(0.0)
    return running_totals(ends, [lifetime], _before="_log").select(lifetime, "n_at_risk", "n_closed", survival.alias("survival"))


def concordance(scored: DataFrame, lifetime: str, closed: str, prediction: str = "prediction") -> DataFrame:
    """One row: n_rows, n_comparable pairs, and the share of them that the predictions put in the right order.

    Two rows are comparable if the one with the smaller lifetime is closed; equal predictions count one half.
    Lifetimes are ranked.  Two ranks first differ in one binary digit, so on that digit's level the pair is a
    comparison of scores between the halves of one group, and no pair has to be formed.
    """
    counts = scored.groupBy(lifetime, prediction).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(closed) == 1).alias("_closed"))
    counts = counts.checkpoint()
    ages = counts.select(lifetime).distinct().withColumn("_one", F.lit(1))
    ranked = running_totals(ages, [lifetime], _rank="_one").drop("_one").checkpoint()
    levels = max(ranked.count() - 1, 1).bit_length()
    halves = counts.join(ranked, lifetime).withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    upper = F.expr("shiftright(_rank, _level) % 2") == 1
    halves = halves.select(prediction, "_level", F.expr("shiftright(_rank, _level + 1)").alias("_group"),
                           F.when(upper, F.col("_n")).otherwise(0).alias("_longer"),
                           F.when(upper, 0).otherwise(F.col("_closed")).alias("_shorter"))
    wins = pair_wins(halves, ["_level", "_group"], prediction, "_longer", "_shorter")
    pairs = F.sum(F.col("n_pos").cast("decimal(18,0)") * F.col("n_neg").cast("decimal(18,0)")).cast("bigint")
    total = wins.agg(F.coalesce(pairs, F.lit(0)).alias("n_comparable"), F.sum("wins").alias("_wins"))
    return counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows")).crossJoin(F.broadcast(total)).select(
        "n_rows", "n_comparable", F.when(F.col("n_comparable") > 0, F.col("_wins") / F.col("n_comparable")).alias("concordance"))
