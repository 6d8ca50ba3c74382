"""Running totals and rank statistics over tables of any size.

A window without a partition sorts a whole table in one task, and one partitioned by a skewed group sorts a
large group there.  Here rows are range partitioned by the full order instead, summed up within their partition,
and the totals of the partitions before it (one row per partition) are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.session import checkpoint_root, shuffle_partitions


def running_totals(rows: DataFrame, order_cols: Sequence[str], **sums: str) -> DataFrame:
    """Add, for every ``name=column``, the sum of the column over all rows before this one (0 for the first).

    The order must be total; the ordered rows are checkpointed, which fixes their partitions.
    """
    checkpoint_root(rows.sparkSession)
    placed = (rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order_cols)
              .sortWithinPartitions(*order_cols).withColumn("_tag", F.monotonically_increasing_id())
              .checkpoint().withColumn("_part", F.shiftright("_tag", 33)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_part").orderBy("_tag").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
               .select("_part", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in sums]))
    totals = {name: F.coalesce(F.sum(c).over(within), F.lit(0)) for name, c in sums.items()}
    return (placed.withColumns(totals).join(F.broadcast(offsets), "_part")
            .withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums})
            .select(*rows.columns, *sums))


def pair_wins(rows: DataFrame, groups: Sequence[str], score: str, positives: str, negatives: str) -> DataFrame:
    """Compare the scores of all positives with those of all negatives of their group, without forming pairs.

    ``positives`` and ``negatives`` are counts per row.  Returns per group n_pos, n_neg and ``wins``: the number of
    pairs in which the positive scores higher, equal scores counting one half.
    """
    scores = rows.groupBy(*groups, score).agg(F.sum(positives).alias("_pos"), F.sum(negatives).alias("_neg"))
    ranked = running_totals(scores, [*groups, score], _below="_neg")
    # sums of products are exact: they can exceed what a double tells apart
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    doubled = F.sum(whole("_pos") * (whole("_below") * 2 + whole("_neg")))
    totals = ranked.groupBy(*groups).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                                         F.min("_below").alias("_start"), doubled.alias("_doubled"))
    inside = F.col("_doubled") - whole("_start") * whole("n_pos") * 2
    return totals.select(*groups, "n_pos", "n_neg", (inside.cast("double") / 2).alias("wins"))
