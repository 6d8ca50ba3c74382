"""Exact and approximate distinct lines.

Lines compare as whole strings: no trimming, case folding or Unicode
normalisation, and the empty line is a value.  Distinct counting is a hash
aggregation with map-side combining (the classic combiner), so repeated
lines shrink before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.sources.landing import folder_of


def line_copies(lines: DataFrame) -> DataFrame:
    """One row per distinct line with the number of input rows carrying it."""
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))


def distinct_lines(lines: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct lines, optionally sorted ascending by binary string order."""
    out = lines.select("line").distinct()
    return out.orderBy("line") if ordered else out


def first_occurrences(lines: DataFrame) -> DataFrame:
    """Each distinct line with the smallest line_id carrying it."""
    return lines.groupBy("line").agg(F.min("line_id").alias("first_line_id"))


def approx_distinct_per_folder(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ distinct estimates per landing folder."""
    return (lines.groupBy(folder_of(F.col("file_name")).alias("folder"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.approx_count_distinct("line", rsd).alias("approx_distinct")))
