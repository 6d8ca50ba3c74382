"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

ROWS_PER_CHUNK = 20_000


def numbered(rows: DataFrame, group: list[str], key: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no particular order.

    Each group is dealt into chunks by a hash of ``key``, so that one large group is numbered by many
    tasks; chunk sizes are counted first and give each chunk its first number.  Rows that agree in
    ``group`` and ``key`` may swap numbers, and ``group`` must not be null.  ``rows`` is read twice.
    """
    total = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("__rows"))
    most = total.agg(F.max("__rows")).first()[0] or 0
    chunks = max(1, -(-most // ROWS_PER_CHUNK))
    dealt = rows.withColumn("__chunk", F.pmod(F.xxhash64(*key), F.lit(chunks)))
    before = Window.partitionBy(*group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy(*group, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__first", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n"))
    order = Window.partitionBy(*group, "__chunk").orderBy(*key)
    within = dealt.withColumn("__row", F.row_number().over(order) - 1)
    # the rows already lie by these columns, so the join moves none of them
    return (within.join(firsts, [*group, "__chunk"]).withColumn(name, F.col("__first") + F.col("__row"))
            .select(*rows.columns, name))
