"""Incremental loaders: restarts give the same table as one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from tenure.operators import purchases as P
from tenure.session import checkpoint_root
from tenure.sources.tables import read_table
from tenure.streaming import daily

T = dt.datetime
D = dt.date
PURCHASE_SCHEMA = ("txn_id bigint, customer_id string, txn_date date, amount double, "
                   "channel string, loaded_at timestamp_ntz")


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def land(df, path, i):
    df.coalesce(1).write.parquet(f"{path}/part-{i:05d}")


def test_daily_upsert_restart_matches_one_run(spark, mid_dir, scratch):
    log = read_table(spark, mid_dir, "purchases")
    want = as_set(P.latest_versions(log), P.PURCHASE_COLUMNS)
    daily.apply_daily_batches(spark, log, f"{scratch}/t", f"{scratch}/s", days_per_commit=200,
                              stop_after_commits=2)
    stopped_at = daily.last_applied_day(spark, f"{scratch}/s")
    assert stopped_at is not None
    got = daily.apply_daily_batches(spark, log, f"{scratch}/t", f"{scratch}/s", days_per_commit=200)
    assert as_set(got, P.PURCHASE_COLUMNS) == want
    assert daily.last_applied_day(spark, f"{scratch}/s") > stopped_at


def test_daily_upsert_reads_a_backlog_once_for_all_commits(spark, scratch):
    # made-up purchase log rows for the test, each day's spread over all files
    log = spark.range(600).select(
        (F.col("id") % 200).alias("txn_id"), F.lit("c").alias("customer_id"), F.lit(D(2024, 1, 1)).alias("txn_date"),
        F.when(F.col("id") % 7 > 0, F.col("id").cast("double")).alias("amount"), F.lit(None).cast("string").alias("channel"),
        F.timestamp_add("HOUR", 5 * F.col("id"), F.lit(T(2024, 2, 1)).cast("timestamp_ntz")).alias("loaded_at"))
    log.union(log.limit(50)).repartition(3).write.parquet(f"{scratch}/log")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    stored = spark.read.parquet(f"{scratch}/log")
    got = daily.apply_daily_batches(spark, stored.mapInArrow(counted, stored.schema), f"{scratch}/t", f"{scratch}/s",
                                    days_per_commit=20)
    assert as_set(got, P.PURCHASE_COLUMNS) == as_set(P.latest_versions(stored), P.PURCHASE_COLUMNS)
    commits = spark.read.parquet(f"{scratch}/t").groupBy("days").agg(F.countDistinct("load_day").alias("n"))
    assert sorted(r["n"] for r in commits.collect()) == [5, 20, 20, 20, 20, 20, 20]
    assert read.value == 2 * 650  # once for the load days, once for the rows
    assert not glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/daily-upsert-split-*")
