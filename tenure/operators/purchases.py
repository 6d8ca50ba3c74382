"""Purchase log cleaning: current versions, exact repeats.

The landed purchase log holds redeliveries (identical copies), corrections
(same txn_id, later loaded_at) and late rows.  Every operator here is a keyed
aggregation, which Spark runs with map-side partial aggregation, so a hot
customer does not concentrate work: grouping keys are txn ids or whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.session import shuffle_partitions

PURCHASE_COLUMNS = ["txn_id", "customer_id", "txn_date", "amount", "channel", "loaded_at"]
_VERSION_FIELDS = ["customer_id", "txn_date", "amount", "channel", "loaded_at"]

ROWS_PER_TASK = 1 << 19


def distinct_versions(purchases: DataFrame) -> DataFrame:
    """One row per txn_id and loaded_at, co-located by txn_id; redeliveries collapse."""
    row = F.struct(*_VERSION_FIELDS)
    return (purchases.select(*PURCHASE_COLUMNS).repartition("txn_id")
            .groupBy("txn_id", "loaded_at").agg(F.any_value(row).alias("r"))
            .select("txn_id", *[f"r.{c}" for c in _VERSION_FIELDS]))


def latest_versions(purchases: DataFrame, with_version_count: bool = False) -> DataFrame:
    """One row per txn_id: the row with the greatest loaded_at.

    Rows equal in (txn_id, loaded_at) are identical copies, so ties are
    harmless.  Nulls of the winning row are kept (no fallback to older
    versions).  With ``with_version_count`` an ``n_versions`` column counts
    the distinct loaded_at values; both aggregations then share one exchange
    on txn_id.
    """
    row = F.struct(*_VERSION_FIELDS)
    if not with_version_count:
        return (purchases.groupBy("txn_id")
                .agg(F.max_by(row, F.col("loaded_at")).alias("r"))
                .select("txn_id", *[f"r.{c}" for c in _VERSION_FIELDS]))
    return (distinct_versions(purchases).groupBy("txn_id")
            .agg(F.max_by(row, F.col("loaded_at")).alias("r"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select("txn_id", *[f"r.{c}" for c in _VERSION_FIELDS], "n_versions"))


def current_purchases(purchases: DataFrame) -> DataFrame:
    """Latest version per txn_id with a usable date and amount (sequence input).

    Rows are spread by txn_id first, over more tasks the more there are, so a
    task sorts about ``ROWS_PER_TASK`` rows at most.
    """
    tasks = max(shuffle_partitions(purchases.sparkSession), purchases.count() // ROWS_PER_TASK + 1)
    return (latest_versions(purchases.select(*PURCHASE_COLUMNS).repartition(tasks, "txn_id"))
            .where(F.col("txn_date").isNotNull() & F.col("amount").isNotNull()))


def exact_repeats(purchases: DataFrame) -> DataFrame:
    """One row per distinct six-column row with ``copies``; nulls group together."""
    return purchases.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
