"""Daily batch upserts of the purchase log into a keyed purchase table.

The log is applied one load day (calendar day of ``loaded_at``) at a time in
ascending order.  Each day's rows are reduced to the latest version per
txn_id (keyed by txn_id and load day) and stored in the target; the current
table keeps, per txn_id, the row with the greatest loaded_at.  Because the
latest-wins merge is associative and idempotent, re-applying days after a
stop rewrites the same partition with the same rows.

Days are committed in groups (``days_per_commit``): one Spark job writes the
group's days into one partition named after its last day, then the last
applied day is recorded.  A restart reads that record and continues with the
next day; the pending days regroup from there exactly as before, so a
replayed group overwrites its own partition.  A backlog of several groups is
first split into a folder per group, so the log is read once for all of them
and each group reads only its own rows; the split is removed afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators.purchases import PURCHASE_COLUMNS
from tenure.session import passing_work_path, work_path
from tenure.sources.tables import read_table
from tenure.streaming.tables import latest_per_key, read_or_none


def last_applied_day(spark: SparkSession, state_path: str) -> dt.date | None:
    """The last load day recorded as applied, or None before the first commit."""
    state = read_or_none(spark, state_path)
    if state is None:
        return None
    row = state.agg(F.max("last_day")).first()
    return row[0]


def apply_daily_batches(spark: SparkSession, log: DataFrame, target_path: str, state_path: str,
                        days_per_commit: int = 92, stop_after_commits: int | None = None) -> DataFrame:
    """Upsert the log into ``target_path`` day by day; return the current table.

    ``stop_after_commits`` stops early (as a crash would) to exercise restarts.
    """
    done = last_applied_day(spark, state_path)
    pending = log.select(F.to_date("loaded_at").alias("d")).distinct()
    if done is not None:
        # more rows may have been loaded on the last applied day: apply that day again
        pending = pending.where(F.col("d") >= F.lit(done))
    days = sorted(r["d"] for r in pending.collect())
    groups = [days[start:start + days_per_commit] for start in range(0, len(days), days_per_commit)]
    if stop_after_commits is not None:
        groups = groups[:max(stop_after_commits, 1)]
    with _rows_by_group(log, groups) as batches:
        for group, batch in zip(groups, batches):
            reduced = latest_per_key(batch, ["txn_id", "load_day"], ["loaded_at"],
                                     PURCHASE_COLUMNS + ["load_day"])
            reduced.write.mode("overwrite").parquet(
                f"{target_path}/days={group[0].isoformat()}_{group[-1].isoformat()}")
            spark.sql("SELECT :day AS last_day", {"day": group[-1]}).write.mode("overwrite").parquet(state_path)
    return current_purchases_table(spark, target_path)


@contextmanager
def _rows_by_group(log: DataFrame, groups: Sequence[Sequence[dt.date]]) -> Iterator[list[DataFrame]]:
    """The log rows of each group of load days, for which the log is read once; valid within the block."""
    if not groups:
        yield []
        return
    spark, ts_type = log.sparkSession, log.schema["loaded_at"].dataType
    lower = F.lit(groups[0][0].isoformat()).cast("date").cast(ts_type)
    upper = F.lit((groups[-1][-1] + dt.timedelta(days=1)).isoformat()).cast("date").cast(ts_type)
    rows = (log.where((F.col("loaded_at") >= lower) & (F.col("loaded_at") < upper))
            .select(*PURCHASE_COLUMNS, F.to_date("loaded_at").alias("load_day")))
    if len(groups) == 1:
        yield [rows]
        return
    day_group = F.coalesce(*[F.when(F.col("load_day") <= F.lit(group[-1]), i) for i, group in enumerate(groups)])
    split = rows.withColumn("day_group", day_group)
    with passing_work_path(spark, "daily-upsert-split") as path:
        split.write.partitionBy("day_group").parquet(path)
        stored = spark.read.schema(split.schema).parquet(path)
        yield [stored.where(F.col("day_group") == i).drop("day_group") for i in range(len(groups))]


def current_purchases_table(spark: SparkSession, target_path: str) -> DataFrame:
    """Latest row per txn_id over every applied day."""
    stored = read_or_none(spark, target_path)
    if stored is None:
        return spark.createDataFrame([], "txn_id bigint, customer_id string, txn_date date, "
                                         "amount double, channel string, loaded_at timestamp_ntz")
    return latest_per_key(stored.select(*PURCHASE_COLUMNS), ["txn_id"], ["loaded_at"],
                          PURCHASE_COLUMNS)


def purchase_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the purchase log day by day to a fresh target; return the current table."""
    root = work_path(spark, "daily-upsert")
    return apply_daily_batches(spark, read_table(spark, data_dir, "purchases"),
                               f"{root}/purchases", f"{root}/state")
