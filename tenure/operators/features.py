"""Feature preparation: assembling, indexing, scaling, noise controls, splits.

Column statistics (norms, deviations) are computed in one aggregation and
joined back as a one-row broadcast, whose size is fixed by the number of
columns, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.functions.randomness import keyed_normal, keyed_uniform

STORE_FEATURES = ["floor_area", "monthly_rent", "staff_count", "competitor_count",
                  "footfall", "avg_ticket", "format_code", "district_income"]


def all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-null."""
    return df.where(all_present(cols))


def assemble_array(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Pack columns, in order, into an ``array<double>`` column."""
    return df.withColumn(output, F.array(*[F.col(c).cast("double") for c in cols]))


def assemble_vector(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Pack columns into an ML vector (rows must be complete)."""
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def to_vector(df: DataFrame, array_col: str = "features", output: str | None = None) -> DataFrame:
    """Convert an ``array<double>`` column into an ML vector column."""
    return df.withColumn(output or array_col, array_to_vector(F.col(array_col)))


def to_array(df: DataFrame, vector_col: str, output: str | None = None) -> DataFrame:
    """Convert an ML vector column into ``array<double>``."""
    return df.withColumn(output or vector_col, vector_to_array(F.col(vector_col)))


def index_labels(df: DataFrame, input_col: str, output_col: str):
    """Fit a label index numbering values by descending frequency, ties in string order."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc").fit(df)


def index_categorical_slots(df: DataFrame, max_categories: int = 4, input_col: str = "features",
                            output_col: str = "indexed"):
    """Fit a slot indexer: slots with at most ``max_categories`` values become categories.

    Category codes put 0.0 first (when present) and the other values in
    ascending order; other slots pass through unchanged.
    """
    return VectorIndexer(inputCol=input_col, outputCol=output_col,
                         maxCategories=max_categories).fit(df)


def population_std(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the population standard deviation of each column."""
    return df.agg(*[F.stddev_pop(c).alias(c) for c in cols])


def scale_columns(df: DataFrame, cols: Sequence[str], scales: DataFrame) -> DataFrame:
    """Divide each column by the one-row ``scales`` value of the same name (0 stays 0)."""
    renamed = scales.select(*[F.col(c).alias(f"_scale_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(renamed))
    for c in cols:
        s = F.col(f"_scale_{c}")
        out = out.withColumn(c, F.when(s == 0, F.lit(0.0)).otherwise(F.col(c) / s))
    return out.drop(*[f"_scale_{c}" for c in cols])


def unit_norm_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Divide each column by its root sum of squares, without centring."""
    norms = df.agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))).alias(c) for c in cols])
    return scale_columns(df, cols, norms)


def standardise_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Divide each column by its population standard deviation (no centring)."""
    return scale_columns(df, cols, population_std(df, cols))


def add_noise_columns(df: DataFrame, key: str, n: int = 14, seed: int = 42,
                      prefix: str = "noise_") -> DataFrame:
    """Append ``n`` standard normal columns that depend only on (seed, key, column).

    Repeated rows of one key get equal values and reruns are identical,
    whatever the partitioning.
    """
    return df.select("*", *[keyed_normal(F.col(key), seed, j).alias(f"{prefix}{j}")
                            for j in range(1, n + 1)])


def keyed_split(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3),
                names: Sequence[str] = ("train", "test"), seed=42,
                output: str = "split") -> DataFrame:
    """Assign each row to a named split by a keyed uniform draw.

    Rows sharing a key share a split; the result does not depend on
    partitioning, and every row lands in exactly one split.
    """
    u = keyed_uniform(F.col(key), seed)
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for b, name in zip(bounds, names[:-1]):
        expr = F.when(u < b, name) if expr is None else expr.when(u < b, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn(output, expr)


def keyed_folds(df: DataFrame, key: str, k: int = 3, seed=7, output: str = "fold") -> DataFrame:
    """Assign each row to one of ``k`` disjoint folds by a keyed uniform draw."""
    u = keyed_uniform(F.col(key), seed)
    return df.withColumn(output, F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))
