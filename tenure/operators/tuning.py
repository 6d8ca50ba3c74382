"""Model selection: holdout grids, k-fold cross-validation and model comparison.

Splits come from keyed uniforms (see :mod:`tenure.operators.features`), so a
rerun on any cluster layout evaluates the same rows.  Every setting is
fitted from scratch on the unfitted estimator; independent fits are
submitted concurrently as separate Spark jobs over a cached input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators.linear import moments_by
from tenure.operators.metrics import regression_metrics


def _rmse(scored: DataFrame) -> float:
    e = F.col("label") - F.col("prediction")
    return float(scored.agg(F.sqrt(F.avg(e * e))).first()[0])


def holdout_grid(rows: DataFrame, cols: Sequence[str], label: str, grid: Sequence[tuple], split_col: str = "split"):
    """Least-squares holdout over (fit_intercept, elastic_net, max_iter, reg) settings.

    Every setting is fitted and scored on the cross-products of the ``train`` rows and of all others, so the table
    is read twice however many settings there are.  Returns the per-setting table (is_best marks the lowest
    validation RMSE; ties prefer no penalty, then an intercept, a smaller mix, fewer iterations) and the best
    setting's validation predictions.
    """
    split = F.when(F.col(split_col) == "train", "train").otherwise("validation")
    parts = moments_by(rows.withColumn("_part", split), "_part", cols, label)
    fits = {s: parts["train"].fit_elastic_net(s[0], s[3], s[1], s[2]) for s in grid}
    errors = {s: parts["validation"].rmse(*fit) for s, fit in fits.items()}
    # settings that differ only by rounding are ties
    best = min(grid, key=lambda s: (float(f"{errors[s]:.10g}"), s[3], not s[0], s[1], s[2]))
    table = rows.sparkSession.createDataFrame(
        [(fi, float(en), int(it), float(reg), errors[fi, en, it, reg], (fi, en, it, reg) == best) for fi, en, it, reg in grid],
        "fit_intercept boolean, elastic_net double, max_iter int, reg double, rmse double, is_best boolean")
    beta, intercept = fits[best]
    prediction = sum((F.lit(float(b)) * F.col(c) for b, c in zip(beta, cols)), F.lit(intercept))
    return table, rows.where(split == "validation").withColumn("prediction", prediction)


def kfold_grid(spark: SparkSession, rows: DataFrame, make_estimator: Callable,
               grid: Sequence[tuple], fold_col: str = "fold", k: int = 3,
               parallelism: int = 4):
    """Mean validation RMSE of each setting over ``k`` keyed folds.

    ``make_estimator(*setting)`` returns an unfitted estimator.  Returns a
    list of (setting, mean_rmse).
    """
    data = rows.cache()
    jobs = [(s, f) for s in grid for f in range(k)]

    def one(job):
        setting, fold = job
        model = make_estimator(*setting).fit(data.where(F.col(fold_col) != fold))
        return setting, _rmse(model.transform(data.where(F.col(fold_col) == fold)))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, jobs))
    data.unpersist()
    means = []
    for s in grid:
        vals = [r for setting, r in results if setting == s]
        means.append((s, sum(vals) / len(vals)))
    return means


def compare_models(scored: dict[str, DataFrame]) -> DataFrame:
    """Test metrics per named model; ``is_best`` marks the lowest RMSE (ties by name)."""
    parts = [regression_metrics(df).select(F.lit(name).alias("model"), "mse", "rmse", "mae", "r2")
             for name, df in scored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.collect()
    best = min(rows, key=lambda r: (r["rmse"], r["model"]))["model"]
    spark = out.sparkSession
    return spark.createDataFrame(
        [(r["model"], r["mse"], r["rmse"], r["mae"], r["r2"], r["model"] == best) for r in rows],
        "model string, mse double, rmse double, mae double, r2 double, is_best boolean")
