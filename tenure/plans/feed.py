"""Purchase feed loading and the end-to-end Markov transition job.

The loader is restartable: it records loaded files in a registry table and
skips them on the next run.  Each run writes its table rows and quarantined
lines into one partition named after the set of files it loads, and appends
the file names to the registry last.  A run stopped before the registry
append is replayed with the same files, so it overwrites the same partition
instead of duplicating rows.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import sequences as S
from tenure.plans.landing import FEED_LINES_SQL
from tenure.session import work_path
from tenure.streaming.tables import read_or_none
from tenure.sources import landing as L
from tenure.sources.files import load_lines
from tenure.sources.tables import read_table
from tenure.sources.writers import write_lines

FEED_TABLE_COLUMNS = ["txn_id", "customer_id", "txn_date", "amount", "file_name", "line_no"]


def _load_run(feed: DataFrame, run: str, table_path: str, quarantine_path: str) -> None:
    """Write the valid and the rejected lines of one run, over what an earlier attempt left."""
    parsed = L.parse_feed_lines(feed).persist(StorageLevel.MEMORY_AND_DISK)
    (L.first_line_per_txn(L.valid_feed(parsed)).select(*FEED_TABLE_COLUMNS, "line_id")
     .write.mode("overwrite").parquet(f"{table_path}/run={run}"))
    (parsed.where(~F.col("skipped") & F.col("reason").isNotNull())
     .select("line_id", "file_name", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(f"{quarantine_path}/run={run}"))
    parsed.unpersist()


def load_purchase_feed(spark: SparkSession, lines: DataFrame, table_path: str,
                       quarantine_path: str, registry_path: str) -> DataFrame:
    """Load feed files not yet in the registry; return the purchase table.

    A run first records which files it takes, then writes them, then records
    that it is done.  A run that stopped is repeated with the same files, so
    its lines are never stored twice.  Of all lines with one txn_id the
    smallest line_id counts, whatever order the files came in.
    """
    feed = L.folder_lines(lines, "feed")
    planned_path, done_path = f"{registry_path}/planned", f"{registry_path}/done"
    planned = read_or_none(spark, planned_path)
    fresh = feed.select("file_name").distinct()
    if planned is not None:
        done = read_or_none(spark, done_path)
        finished = set() if done is None else {r["run"] for r in done.select("run").distinct().collect()}
        for run in sorted({r["run"] for r in planned.select("run").distinct().collect()} - finished):
            own = planned.where(F.col("run") == run).select("file_name")
            _load_run(feed.join(own, "file_name", "left_semi"), run, table_path, quarantine_path)
            spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(done_path)
        fresh = fresh.join(planned.select("file_name"), "file_name", "left_anti")
    if not fresh.isEmpty():
        run = uuid.uuid4().hex
        fresh.select("file_name", F.lit(run).alias("run")).write.mode("append").parquet(planned_path)
        own = spark.read.parquet(planned_path).where(F.col("run") == run).select("file_name")
        _load_run(feed.join(own, "file_name", "left_semi"), run, table_path, quarantine_path)
        spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(done_path)
    loaded = read_or_none(spark, table_path)
    if loaded is None:
        return spark.createDataFrame([], "txn_id bigint, customer_id string, txn_date date, "
                                         "amount double, file_name string, line_no bigint")
    return L.first_line_per_txn(loaded).select(*FEED_TABLE_COLUMNS)


def purchase_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase table loaded from the raw feed into a fresh target."""
    root = work_path(spark, "feed-load")
    return load_purchase_feed(spark, read_table(spark, data_dir, "raw_lines"),
                              f"{root}/purchases", f"{root}/quarantine", f"{root}/loaded_files")


def run_markov_job(spark: SparkSession, lines_path: str, output_path: str,
                   quarantine_path: str, lines_format: str = "parquet") -> DataFrame:
    """Parse the feed, count state transitions and write ``from,to<TAB>n`` lines.

    ``lines_path`` is a line table (Parquet) or, with ``lines_format='text'``,
    a folder of landing text files.  ``output_path`` must not exist.  Rejected
    feed lines are written to ``quarantine_path`` with file_name, line_no and
    reason.
    """
    lines = load_lines(spark, lines_path, lines_format)
    parsed = L.parse_feed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    (parsed.where(~F.col("skipped") & F.col("reason").isNotNull())
     .select("file_name", "line_no", "line", "reason")
     .write.mode("errorifexists").parquet(quarantine_path))
    purchases = L.first_line_per_txn(L.valid_feed(parsed))
    counts = S.transition_counts(S.purchase_sequence(purchases))
    write_lines(counts, output_path, template="%s,%s\t%d", cols=["from_state", "to_state", "n"])
    parsed.unpersist()
    return spark.read.option("lineSep", "\n").text(output_path).select(
        F.split("value", "[,\t]").alias("_p")).select(
        F.get("_p", 0).alias("from_state"), F.get("_p", 1).alias("to_state"),
        F.get("_p", 2).cast("bigint").alias("n"))


def markov_transition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole transition job over the raw feed, written to a fresh folder."""
    root = work_path(spark, "markov")
    return run_markov_job(spark, f"{data_dir.rstrip('/')}/raw_lines.parquet",
                          f"{root}/transitions", f"{root}/rejected")


# ----------------------------------------------------------------------------- reference SQL

PURCHASE_FEED_LOAD_SQL = FEED_LINES_SQL + """, k AS (
  SELECT CAST(trim(a[2], ' ') AS BIGINT) AS txn_id, a[1] AS customer_id,
         CAST(trim(a[3], ' ') AS DATE) AS txn_date, CAST(trim(a[4], ' ') AS DOUBLE) AS amount,
         file_name, line_no, line_id FROM c WHERE reason IS NULL)
SELECT txn_id, customer_id, txn_date, amount, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY line_id) AS rn FROM k) WHERE rn = 1
"""

MARKOV_TRANSITION_JOB_SQL = PURCHASE_FEED_LOAD_SQL.replace(
    "SELECT txn_id, customer_id, txn_date, amount, file_name, line_no FROM (",
    ", cur AS (SELECT txn_id, customer_id, txn_date, amount FROM (", 1) + """), s AS (
  SELECT *, lead(txn_date) OVER w AS nd, lead(amount) OVER w AS na,
            lead(txn_date, 2) OVER w AS nd2, lead(amount, 2) OVER w AS na2
  FROM cur WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date, txn_id)
), st AS (
  SELECT
    (CASE WHEN nd - txn_date < 30 THEN 'S' WHEN nd - txn_date < 60 THEN 'M' ELSE 'L' END) ||
    (CASE WHEN na = 0 THEN (CASE WHEN amount < 0 THEN 'L' ELSE 'G' END)
          WHEN amount / na < 0.9 THEN 'L' WHEN amount / na < 1.1 THEN 'E' ELSE 'G' END) AS from_state,
    (CASE WHEN nd2 - nd < 30 THEN 'S' WHEN nd2 - nd < 60 THEN 'M' ELSE 'L' END) ||
    (CASE WHEN na2 = 0 THEN (CASE WHEN na < 0 THEN 'L' ELSE 'G' END)
          WHEN na / na2 < 0.9 THEN 'L' WHEN na / na2 < 1.1 THEN 'E' ELSE 'G' END) AS to_state
  FROM s WHERE nd2 IS NOT NULL)
SELECT from_state, to_state, CAST(count(*) AS BIGINT) AS n FROM st GROUP BY 1, 2
"""

