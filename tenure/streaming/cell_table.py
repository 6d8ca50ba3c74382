"""A stored table of latest cells that merges, deletes and lookups read only in part.

Cells lie in partitions by a hash of their row key.  Every change has a number and writes new versions of the
partitions that it touches, then records them; the current table is the newest recorded version of each
partition.  A change that stopped half-way was never recorded, and doing it again replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import cells as C
from tenure.streaming.tables import read_or_none

PARTITIONS = 64
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, ts timestamp_ntz, seq bigint"


def partition_of(row_key: Column) -> Column:
    return F.pmod(F.xxhash64(row_key), F.lit(PARTITIONS)).cast("int")


def _touched(rows: DataFrame) -> list[int]:
    """The partitions that rows belong to, ``PARTITIONS`` numbers at most."""
    return sorted(r[0] for r in rows.select(partition_of(F.col("row_key"))).distinct().collect())


def stored_cells(spark: SparkSession, path: str, partitions: list[int] | None = None, before: int | None = None) -> DataFrame:
    """The current cells (of some partitions; as they were before a change), read by partition filters alone."""
    changes = read_or_none(spark, f"{path}/changes")
    if changes is None:
        return spark.createDataFrame([], CELL_SCHEMA)
    if before is not None:
        changes = changes.where(F.col("change") < before)
    newest: dict[int, list[int]] = {}
    for r in changes.groupBy("part").agg(F.max("change").alias("change")).collect():
        if partitions is None or r.part in partitions:
            newest.setdefault(r.change, []).append(r.part)
    wanted = reduce(lambda a, b: a | b, [(F.col("change") == c) & F.col("part").isin(p) for c, p in newest.items()], F.lit(False))
    return spark.read.schema(f"{CELL_SCHEMA}, change int, part int").parquet(f"{path}/cells").where(wanted).select(*C.CELL_COLUMNS)


def _rewrite(spark: SparkSession, path: str, change: int, touched: list[int], new_cells: Callable[[DataFrame], DataFrame]) -> None:
    cells = new_cells(stored_cells(spark, path, touched, before=change)).withColumn("part", partition_of(F.col("row_key")))
    # rebalancing gives each partition few files and cuts a large one into several
    cells.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{path}/cells/change={change}")
    spark.createDataFrame([(p,) for p in touched], "part int").coalesce(1).write.mode("overwrite").parquet(f"{path}/changes/change={change}")


def merge_puts(spark: SparkSession, path: str, writes: DataFrame, change: int) -> None:
    """Upsert the puts of a batch of writes as change number ``change``."""
    puts = C.latest_puts(C.valid_puts(writes)).checkpoint()
    _rewrite(spark, path, change, _touched(puts), lambda cells: C.merge_cells(cells, puts))


def delete_cells(spark: SparkSession, path: str, writes: DataFrame, change: int, scope: str = "column") -> None:
    """Remove what the deletes of a batch of writes name, as change number ``change``."""
    _rewrite(spark, path, change, _touched(writes.where(F.col("op") == "delete")), lambda cells: C.delete_rows(cells, writes, scope))


def lookup(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """Answer requests from the partitions of their row keys."""
    return C.lookup_cells(stored_cells(spark, path, _touched(requests)), requests)
