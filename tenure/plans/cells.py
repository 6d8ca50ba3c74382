"""Keyed cell store jobs over the ``cell_writes`` log and ``cell_requests``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import cells as C
from tenure.session import work_path
from tenure.sources.tables import read_table
from tenure.streaming import cell_table

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per cell over all puts (latest ts, then seq)."""
    return C.upsert_cells(read_table(spark, data_dir, "cell_writes"))


def cell_put_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined puts to unknown families."""
    return C.rejected_puts(read_table(spark, data_dir, "cell_writes"))


def delete_cell_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cells without any row named by a delete (row scope)."""
    writes = read_table(spark, data_dir, "cell_writes")
    return C.delete_rows(C.upsert_cells(writes), writes)


def cell_store_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after applying puts and deletes in arrival (seq) order."""
    return C.replay_cells(read_table(spark, data_dir, "cell_writes"), ("seq",))


def cell_snapshot_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The store as it stood at ``as_of`` (writes applied in (ts, seq) order)."""
    return C.snapshot_as_of(read_table(spark, data_dir, "cell_writes"), as_of)


def lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the lookup requests against the replayed store."""
    requests = read_table(spark, data_dir, "cell_requests")
    # every write names its row, so only the requested rows are replayed
    writes = read_table(spark, data_dir, "cell_writes").join(
        requests.select("row_key").distinct(), "row_key", "left_semi")
    return C.lookup_cells(C.replay_cells(writes, ("seq",)), requests)


def delete_cells_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cells without the row, family or cell that each delete names."""
    writes = read_table(spark, data_dir, "cell_writes")
    return C.delete_rows(C.upsert_cells(writes), writes, "column")


def stored_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest cells in a stored table, apply the deletes to it, and answer requests from it."""
    path, writes = work_path(spark, "cell-table"), read_table(spark, data_dir, "cell_writes")
    cell_table.merge_puts(spark, path, writes, 0)
    cell_table.delete_cells(spark, path, writes, 1)
    return cell_table.lookup(spark, path, read_table(spark, data_dir, "cell_requests"))


# ----------------------------------------------------------------------------- reference SQL

_REPLAY_TEMPLATE = """
WITH puts AS (
  SELECT * FROM cell_writes WHERE op = 'put' AND family IN ('info', 'stats') {filter}
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY row_key, family, qualifier ORDER BY {order_desc}) AS rn FROM puts) WHERE rn = 1
), dels AS (
  SELECT * FROM cell_writes WHERE op = 'delete' {filter}
), store AS (
  SELECT l.row_key, l.family, l.qualifier, l.value, l.ts, l.seq FROM last l
  WHERE NOT EXISTS (
    SELECT 1 FROM dels d WHERE d.row_key = l.row_key AND {later}
      AND (d.family IS NULL OR (d.family = l.family AND (d.qualifier IS NULL OR d.qualifier = l.qualifier))))
)"""

_REPLAY_BY_SEQ = _REPLAY_TEMPLATE.format(filter="", order_desc="seq DESC", later="d.seq > l.seq")

UPSERT_CELLS_SQL = """
SELECT row_key, family, qualifier, value, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM cell_writes WHERE op = 'put' AND family IN ('info', 'stats')) WHERE rn = 1
"""

DELETE_CELL_ROWS_SQL = f"""
SELECT * FROM ({UPSERT_CELLS_SQL}) c
WHERE c.row_key NOT IN (SELECT row_key FROM cell_writes WHERE op = 'delete')
"""

DELETE_CELLS_BY_SCOPE_SQL = f"""
SELECT * FROM ({UPSERT_CELLS_SQL}) c WHERE NOT EXISTS (
  SELECT 1 FROM cell_writes d WHERE d.op = 'delete' AND d.row_key = c.row_key
    AND (d.family IS NULL OR (d.family = c.family AND (d.qualifier IS NULL OR d.qualifier = c.qualifier))))
"""

STORED_CELL_LOOKUP_SQL = f"""
SELECT r.request_id, c.row_key, c.family, c.qualifier, c.value, c.ts
FROM cell_requests r JOIN ({DELETE_CELLS_BY_SCOPE_SQL}) c ON c.row_key = r.row_key
  AND (r.family IS NULL OR r.family = c.family) AND (r.qualifier IS NULL OR r.qualifier = c.qualifier)
"""

CELL_STORE_REPLAY_SQL = _REPLAY_BY_SEQ + "\nSELECT * FROM store"

CELL_SNAPSHOT_AS_OF_SQL = _REPLAY_TEMPLATE.format(
    filter="AND ts <= TIMESTAMP '2024-07-01 00:00:00'", order_desc="ts DESC, seq DESC",
    later="(d.ts > l.ts OR (d.ts = l.ts AND d.seq > l.seq))") + "\nSELECT * FROM store"

LOOKUP_CELLS_SQL = _REPLAY_BY_SEQ + """
SELECT r.request_id, c.row_key, c.family, c.qualifier, c.value, c.ts
FROM cell_requests r JOIN store c ON c.row_key = r.row_key
  AND (r.family IS NULL OR r.family = c.family) AND (r.qualifier IS NULL OR r.qualifier = c.qualifier)
"""

CELL_PUT_REJECTS_SQL = """
SELECT *, 'unknown_family' AS reason FROM cell_writes
WHERE op = 'put' AND (family IS NULL OR family NOT IN ('info', 'stats'))
"""
