"""Keyed cell store operations as bulk DataFrame transformations.

A cell is ``(row_key, family, qualifier)`` with a value and a write time.
Instead of one client call per cell, the write log is applied in bulk:

* puts collapse to the latest write per cell with a grouped ``max_by``
  (partial aggregation, so a hot row key is reduced map-side);
* deletes collapse to the latest delete per scope (row, family, cell);
* a cell survives when its last put is later than every delete covering it.

The order of writes is a parameter: ``("seq",)`` replays arrival order,
``("ts", "seq")`` applies client write times with the sequence breaking ties.
The write log is read once: its reduced rows are checkpointed, which also lets
adaptive execution split a skewed partition in the joins that follow (it leaves
a join whole if one side is aggregated in the same stage).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.session import checkpoint_root

FAMILIES = ("info", "stats")
CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "ts", "seq"]


def _order(order_cols: Sequence[str]) -> Column:
    """The write order: a single column stays a plain (hash-aggregatable) value."""
    if len(order_cols) == 1:
        return F.col(order_cols[0])
    return F.struct(*[F.col(c) for c in order_cols])


def valid_puts(writes: DataFrame, families: Sequence[str] = FAMILIES) -> DataFrame:
    """Puts to a known family."""
    return writes.where((F.col("op") == "put") & F.col("family").isin(*families))


def rejected_puts(writes: DataFrame, families: Sequence[str] = FAMILIES) -> DataFrame:
    """The quarantine: puts to an unknown (or missing) family, with a reason."""
    return (writes.where((F.col("op") == "put")
                         & ~F.coalesce(F.col("family").isin(*families), F.lit(False)))
            .withColumn("reason", F.lit("unknown_family")))


def latest_puts(puts: DataFrame, order_cols: Sequence[str] = ("ts", "seq")) -> DataFrame:
    """One row per cell: the put greatest in ``order_cols`` order."""
    order = _order(order_cols)
    return (puts.groupBy(*CELL_KEY)
            .agg(F.max_by(F.struct("value", "ts", "seq"), order).alias("r"))
            .select(*CELL_KEY, "r.value", "r.ts", "r.seq"))


def upsert_cells(writes: DataFrame, families: Sequence[str] = FAMILIES) -> DataFrame:
    """Latest value per cell over all puts: latest ts wins, seq breaks ties.

    Deletes are ignored.  The merge is order-insensitive and idempotent:
    applying the same puts again, or in another order, gives the same cells.
    """
    return latest_puts(valid_puts(writes, families), ("ts", "seq"))


def merge_cells(current: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert new puts into an existing latest-cell table (same rule as above)."""
    return latest_puts(current.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS)))


#: What a delete must name, beside the row key, to be held to it in each scope.
DELETE_SCOPES = {"row": (), "family": ("family",), "column": ("family", "qualifier")}


def delete_rows(cells: DataFrame, writes: DataFrame, scope: str = "row") -> DataFrame:
    """Remove the cells that deletes name, whatever their time.

    With scope ``row`` a delete removes every cell of its row key, with ``family`` only
    those of the family it names, and with ``column`` only the cell it names.  A delete
    that leaves its family or qualifier null covers the whole row or family.
    """
    named = DELETE_SCOPES[scope]
    deleted = writes.where(F.col("op") == "delete").select(
        *[F.col(c).alias(f"_{c}") for c in ("row_key", *named)]).distinct()
    covered = F.lit(True)
    for c in reversed(named):
        covered = F.col(f"_{c}").isNull() | ((F.col(f"_{c}") == F.col(c)) & covered)
    return cells.join(deleted, (F.col("row_key") == F.col("_row_key")) & covered, "left_anti").select(*CELL_COLUMNS)


def replay_cells(writes: DataFrame, order_cols: Sequence[str] = ("seq",),
                 families: Sequence[str] = FAMILIES) -> DataFrame:
    """Final cells after applying every put and delete in ``order_cols`` order.

    A delete with null family removes the row, with null qualifier the family,
    otherwise the cell; it removes only what was written before it.
    """
    order, kept = _order(order_cols), (F.col("op") == "put") & F.col("family").isin(*families)
    # a cell's writes shrink to one row; with the null keys of row and family deletes beside them, one pass reads all
    checkpoint_root(writes.sparkSession)
    qualifier = F.when(F.col("family").isNotNull(), F.col("qualifier")).alias("qualifier")
    reduced = (writes.where(kept | (F.col("op") == "delete")).groupBy("row_key", "family", qualifier)
               .agg(F.max_by(F.struct("value", "ts", "seq"), F.when(kept, order)).alias("r"),
                    F.max(F.when(kept, order)).alias("_put"),
                    F.max(F.when(F.col("op") == "delete", order)).alias("_del")).checkpoint())
    row_del = reduced.where(F.col("family").isNull()).select("row_key", F.col("_del").alias("_row_del"))
    fam_del = (reduced.where(F.col("family").isNotNull() & F.col("qualifier").isNull() & F.col("_del").isNotNull())
               .select("row_key", "family", F.col("_del").alias("_fam_del")))
    joined = (reduced.where(F.col("_put").isNotNull())
              .join(row_del, "row_key", "left").join(fam_del, ["row_key", "family"], "left"))
    alive = F.lit(True)
    for c in ("_row_del", "_fam_del", "_del"):
        alive = alive & (F.col(c).isNull() | (F.col("_put") > F.col(c)))
    return joined.where(alive).select(*CELL_KEY, "r.value", "r.ts", "r.seq")


def snapshot_as_of(writes: DataFrame, as_of, families: Sequence[str] = FAMILIES) -> DataFrame:
    """The store as it stood at ``as_of``: writes with ts <= as_of, applied in (ts, seq) order."""
    text = as_of.isoformat(sep=" ") if hasattr(as_of, "isoformat") else str(as_of)
    cutoff = F.lit(text).cast(writes.schema["ts"].dataType)
    return replay_cells(writes.where(F.col("ts") <= cutoff), ("ts", "seq"), families)


def lookup_cells(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer lookups: one row per (request, matching cell); misses give no row.

    A null family asks for the whole row and a null qualifier for the whole
    family.  Requests join the store on row_key alone (every request names
    one) and the optional family and qualifier act as a filter, so the store
    is computed once.  A row holds few cells, so even a hot row key joins a
    small set; adaptive execution splits a skewed request partition.
    """
    req = requests.select("request_id", F.col("row_key").alias("_rk"),
                          F.col("family").alias("_fam"), F.col("qualifier").alias("_qual"))
    matches = ((F.col("_fam").isNull() | (F.col("_fam") == F.col("family")))
               & (F.col("_qual").isNull() | (F.col("_qual") == F.col("qualifier"))))
    return (req.join(store, req["_rk"] == store["row_key"], "inner")
            .where(matches)
            .select("request_id", "row_key", "family", "qualifier", "value", "ts"))
