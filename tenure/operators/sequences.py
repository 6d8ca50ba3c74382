"""Ordered purchase sequences and Markov transition counts.

Each customer's purchases are ordered by ``(txn_date, txn_id)``; consecutive
purchases form a *step* (gap in days, next amount) and every step gets a
two-letter state.  Adjacent states form transitions, counted over all
customers into the Markov count matrix.

Skew.  One customer may hold a large share of all purchases, so a window
partitioned by customer would sort that whole history in one task.
:func:`ordered_neighbours` avoids any per-customer group: rows are range
partitioned on the full ordering key (which splits a hot customer across
many partitions), numbered with consecutive global positions, and the
lookahead is computed inside fixed-size blocks of positions with a small
halo copied from the next block.  Every window group therefore holds at most
``block_rows + lookahead`` rows whatever the key distribution.  Rows that lie in
ranges of the ordering key already are paired there by
:func:`neighbours_in_ranges`, without that second shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tenure.functions.states import DEFAULT_GAPS, DEFAULT_RATIOS, purchase_state
from tenure.session import checkpoint_root, shuffle_partitions

_LOW_33 = (1 << 33) - 1
DEFAULT_BLOCK_ROWS = 1 << 16
BLOCKS_PER_TASK = 8


def global_positions(df: DataFrame, order_cols: Sequence[str], ranged: bool = False) -> DataFrame:
    """Add ``pos``: consecutive 0-based positions in ``order_cols`` order.

    The ordering must be total (unique keys).  Rows are range partitioned and
    sorted, tagged with ``monotonically_increasing_id`` (partition index in
    the high bits), and checkpointed so the tags are
    stable and the lineage is cut.  Per-partition row counts (one row per
    partition, a size bounded by the partition count) give each partition's
    offset, broadcast back to turn tags into positions.  With ``ranged``, the
    rows lie in ranges of ``order_cols`` already and are not moved again;
    ``_row`` and ``_rows`` then give each row's place in its range and the range's size.
    """
    spark = df.sparkSession
    ranges = df if ranged else df.repartitionByRange(shuffle_partitions(spark), *order_cols)
    tagged = (ranges.sortWithinPartitions(*order_cols)
              .withColumn("_tag", F.monotonically_increasing_id()))
    checkpoint_root(spark)
    staged = tagged.checkpoint().withColumn("_part", F.shiftright("_tag", 33))
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.col("_n").alias("_rows"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (staged.join(F.broadcast(offsets), "_part")
            .withColumn("_row", F.col("_tag").bitwiseAND(F.lit(_LOW_33)))
            .withColumn("pos", F.col("_offset") + F.col("_row"))
            .drop("_part", "_offset", "_tag", *([] if ranged else ["_row", "_rows"])))


def ordered_neighbours(df: DataFrame, group_col: str, order_cols: Sequence[str],
                       carry_cols: Sequence[str], lookahead: int = 2,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For each row, the next ``lookahead`` rows of its group in order.

    Adds ``pos`` and, for k = 1..lookahead, ``next{k}_<c>`` for each carried
    column (``next1_`` is the immediate successor); values are null where the
    successor belongs to another group or does not exist.  Window groups are
    blocks of ``block_rows`` consecutive positions plus a ``lookahead`` halo,
    so no group is larger than that bound.  The number of tasks grows with the
    rows, so a task sorts about ``BLOCKS_PER_TASK`` blocks however many there are.
    """
    positioned = global_positions(df, [group_col, *order_cols])
    tasks = max(shuffle_partitions(df.sparkSession), positioned.count() // (block_rows * BLOCKS_PER_TASK) + 1)
    block = F.floor(F.col("pos") / block_rows)
    in_halo = (F.col("pos") % block_rows < lookahead) & (block > 0)
    spread = positioned.withColumn(
        "_blk", F.explode(F.when(in_halo, F.array(block, block - 1)).otherwise(F.array(block)))).repartition(tasks, "_blk")
    w = Window.partitionBy("_blk").orderBy("pos")
    cols = []
    for k in range(1, lookahead + 1):
        same = F.lead(group_col, k).over(w) == F.col(group_col)
        for c in carry_cols:
            cols.append(F.when(same, F.lead(c, k).over(w)).alias(f"next{k}_{c}"))
    return (spread.select("*", *cols)
            .where(F.col("_blk") == block)
            .drop("_blk"))


def neighbours_in_ranges(df: DataFrame, group_col: str, order_cols: Sequence[str],
                         carry_cols: Sequence[str], lookahead: int = 2) -> DataFrame:
    """The result of :func:`ordered_neighbours` for rows that lie in ranges of the order already.

    Each range is read in order, a batch of rows at a time, so no row is
    shuffled.  Only the last ``lookahead`` rows of a range have successors
    elsewhere; they are found among the first and last rows of all ranges.
    """
    positioned = global_positions(df, [group_col, *order_cols], ranged=True)
    names = [(k, c, f"next{k}_{c}") for k in range(1, lookahead + 1) for c in carry_cols]
    rows = positioned.drop("_row", "_rows")

    def successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            seen = pa.Table.from_batches([*held, batch]).combine_chunks()
            n = max(seen.num_rows - lookahead, 0)
            found = seen.slice(0, n)
            for k, c, name in names:
                same = pc.equal(seen[group_col].slice(k, n), found[group_col])
                found = found.append_column(name, pc.if_else(same, seen[c].slice(k, n), pa.scalar(None, seen[c].type)))
            yield from found.to_batches()
            held = seen.slice(n).to_batches()

    schema = StructType([*rows.schema, *[StructField(name, rows.schema[c].dataType) for _, c, name in names]])
    at_end = F.col("_row") >= F.col("_rows") - lookahead
    w = Window.orderBy("pos")
    ends = positioned.where(at_end | (F.col("_row") < lookahead)).select("*", *[
        F.when(F.lead(group_col, k).over(w) == F.col(group_col), F.lead(c, k).over(w)).alias(name) for k, c, name in names])
    return rows.mapInArrow(successors, schema).unionByName(ends.where(at_end).drop("_row", "_rows"))


def purchase_sequence(current: DataFrame, gaps=DEFAULT_GAPS, ratios=DEFAULT_RATIOS, lookahead: int = 2,
                      ranged: bool = False) -> DataFrame:
    """Steps, states and following states of current purchases.

    Input: one row per purchase with txn_id, customer_id, txn_date, amount
    (non-null).  Output adds pos, next_txn_id, next_txn_date, next_amount,
    gap_days, state (null for a customer's last purchase), next_state and
    next_gap_days (of the following step, null when there is none).  A
    ``lookahead`` beyond 2 adds the transaction ids of later purchases.  With
    ``ranged``, rows lie in ranges of (customer_id, txn_date, txn_id) already.
    """
    base = current.select("customer_id", "txn_date", "txn_id", "amount")
    neighbours = neighbours_in_ranges if ranged else ordered_neighbours
    nb = neighbours(base, "customer_id", ["txn_date", "txn_id"], ["txn_id", "txn_date", "amount"], lookahead)
    gap = F.datediff("next1_txn_date", "txn_date")
    next_gap = F.datediff("next2_txn_date", "next1_txn_date")
    return nb.select(
        "pos", "txn_id", "customer_id", "txn_date", "amount",
        F.col("next1_txn_id").alias("next_txn_id"),
        F.col("next1_txn_date").alias("next_txn_date"),
        F.col("next1_amount").alias("next_amount"),
        gap.alias("gap_days"),
        purchase_state(gap, F.col("amount"), F.col("next1_amount"), gaps, ratios).alias("state"),
        purchase_state(next_gap, F.col("next1_amount"), F.col("next2_amount"),
                       gaps, ratios).alias("next_state"),
        next_gap.alias("next_gap_days"),
        *[f"next{k}_txn_id" for k in range(3, lookahead + 1)])


def purchase_steps(sequence: DataFrame) -> DataFrame:
    """Each purchase with the customer's next purchase (nulls for the last one)."""
    return sequence.select("txn_id", "customer_id", "txn_date", "amount", "next_txn_id",
                           F.col("gap_days").cast("int").alias("gap_days"), "next_amount")


def purchase_states(sequence: DataFrame) -> DataFrame:
    """One row per purchase that has a next one, with its state."""
    return sequence.where(F.col("state").isNotNull()).select("txn_id", "customer_id", "state")


def transition_counts(sequence: DataFrame) -> DataFrame:
    """Markov count matrix: observed (from_state, to_state) pairs with their count.

    A hash aggregation on at most 81 keys with map-side partial counts.
    """
    return (sequence.where(F.col("next_state").isNotNull())
            .groupBy(F.col("state").alias("from_state"), F.col("next_state").alias("to_state"))
            .agg(F.count(F.lit(1)).alias("n")))


def transition_probabilities(counts: DataFrame) -> DataFrame:
    """Row-normalised transition matrix (the window spans at most nine states)."""
    per_from = Window.partitionBy("from_state")
    return counts.select("from_state", "to_state", "n",
                         (F.col("n") / F.sum("n").over(per_from)).alias("probability"))


def state_sequences(sequence: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each customer's ordered list of states (customers with two or more purchases).

    The lists are built in two levels: sorted partial lists and purchase
    counts per (customer, position block), then one concatenation per
    customer ordered by block, so sorting work is spread even for a customer
    with a very long history.
    """
    stepped = sequence.withColumn("_blk", F.floor(F.col("pos") / block_rows))
    step = F.when(F.col("state").isNotNull(), F.struct("pos", "state"))
    parts = (stepped.groupBy("customer_id", "_blk")
             .agg(F.array_sort(F.collect_list(step)).alias("_part"),
                  F.count(F.lit(1)).alias("_n")))
    lists = (parts.groupBy("customer_id")
             .agg(F.sum("_n").alias("n_purchases"),
                  F.array_sort(F.collect_list(F.struct("_blk", "_part"))).alias("_parts")))
    return (lists.where(F.col("n_purchases") >= 2)
            .select("customer_id", "n_purchases",
                    F.transform(F.flatten(F.transform("_parts", lambda p: p["_part"])),
                                lambda s: s["state"]).alias("states")))


def last_pairs(sequence: DataFrame) -> DataFrame:
    """The last pair of purchases of each customer with two or more: the one that no further step follows."""
    return sequence.where(F.col("state").isNotNull() & F.col("next_state").isNull())


def next_state_forecast(sequence: DataFrame, counts: DataFrame) -> DataFrame:
    """Most likely next state from each customer's last state.

    The best successor per from_state comes from the count matrix, which has
    at most nine from_states, so broadcasting it is bounded.
    """
    last = last_pairs(sequence).select("customer_id", F.col("state").alias("last_state"))
    best = (counts.groupBy("from_state")
            .agg(F.min_by("to_state", F.struct(-F.col("n"), F.col("to_state"))).alias("predicted_state"),
                 (F.max("n") / F.sum("n")).alias("probability")))
    return (last.join(F.broadcast(best), last["last_state"] == best["from_state"], "left")
            .select("customer_id", "last_state", "predicted_state", "probability"))


def purchase_lifetimes(sequence: DataFrame) -> DataFrame:
    """Survival records: days to the customer's next purchase, censored at the data's end.

    The last purchase of each customer is censored at the greatest purchase
    date; same-day repeats (zero days) produce no record.
    """
    last_day = sequence.agg(F.max("txn_date").alias("last_day"))
    end = F.coalesce(F.col("next_txn_date"), F.col("last_day"))
    return (sequence.crossJoin(F.broadcast(last_day))
            .where(end > F.col("txn_date"))
            .select("txn_id", "customer_id", "amount",
                    F.datediff(end, F.col("txn_date")).cast("double").alias("label"),
                    F.when(F.col("next_txn_date").isNotNull(), 1.0).otherwise(0.0).alias("censor")))


def gap_quantiles(sequence: DataFrame, probabilities=(0.25, 0.5, 0.75, 0.9),
                  accuracy: int = 10000) -> DataFrame:
    """Approximate gap percentiles per state (mergeable sketches, partial aggregation)."""
    q = F.percentile_approx("gap_days", list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return (sequence.where(F.col("state").isNotNull())
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("_q"))
            .select("state", "n_pairs",
                    *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]))


def sequence_likelihood(sequence: DataFrame) -> DataFrame:
    """How usual each customer's transitions are under the transition probabilities of all customers.

    Returns n_transitions and mean_log_likelihood per customer with a transition.  Transitions are counted per
    customer once; both the probabilities (81 at most, broadcast) and the means follow from these counts.
    """
    counts = (sequence.where(F.col("next_state").isNotNull())
              .groupBy("customer_id", F.col("state").alias("from_state"), F.col("next_state").alias("to_state"))
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    learned = transition_probabilities(counts.groupBy("from_state", "to_state").agg(F.sum("n").alias("n"))).drop("n")
    return (counts.join(F.broadcast(learned), ["from_state", "to_state"]).groupBy("customer_id")
            .agg(F.sum("n").alias("n_transitions"),
                 (F.sum(F.col("n") * F.log("probability")) / F.sum("n")).alias("mean_log_likelihood")))


def forecast_backtest(sequence: DataFrame) -> DataFrame:
    """Forecast each customer's last transition from all other transitions.

    ``sequence`` must look ahead by three purchases: a transition is a customer's last if no third purchase
    follows.  One aggregation to 81 pairs of states separates what is learned from what is held out.
    """
    last = F.col("next3_txn_id").isNull()
    counts = (sequence.where(F.col("next_state").isNotNull())
              .groupBy(F.col("state").alias("from_state"), F.col("next_state").alias("to_state"))
              .agg(F.count_if(~last).alias("learned"), F.count_if(last).alias("held_out")).checkpoint())
    best = (counts.where("learned > 0").groupBy("from_state")
            .agg(F.min_by("to_state", F.struct(-F.col("learned"), F.col("to_state"))).alias("predicted_state")))
    hits = F.when(F.col("to_state") == F.col("predicted_state"), F.col("held_out")).otherwise(0)
    return (counts.where("held_out > 0").join(F.broadcast(best), "from_state", "left")
            .groupBy("from_state", "predicted_state").agg(F.sum("held_out").alias("n_held_out"), F.sum(hits).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_held_out")))


def purchase_plan(sequence: DataFrame) -> DataFrame:
    """When each customer with two or more purchases should buy again, and whether that day has passed.

    The wait after a state is the smallest gap that at least half of all gaps after that state do not exceed.
    Gaps are counted per state and length first, so the ordered table has a row per state and day at most.
    """
    gaps = (sequence.where(F.col("next_gap_days").isNotNull()).groupBy("state", "next_gap_days")
            .agg(F.count(F.lit(1)).alias("n")))
    of_state = Window.partitionBy("state")
    enough = 2 * F.sum("n").over(of_state.orderBy("next_gap_days")) >= F.sum("n").over(of_state)
    waits = (gaps.withColumn("_enough", enough).where("_enough").groupBy(F.col("state").alias("last_state"))
             .agg(F.min("next_gap_days").cast("int").alias("wait_days")))
    last = last_pairs(sequence).select("customer_id", F.col("next_txn_date").alias("last_date"),
                                       F.col("state").alias("last_state"))
    today = sequence.agg(F.max("txn_date").alias("_today"))
    due = F.date_add("last_date", F.col("wait_days"))
    return (last.join(F.broadcast(waits), "last_state", "left")
            .crossJoin(F.broadcast(today))
            .select("customer_id", "last_date", "last_state", "wait_days", due.alias("due_date"),
                    (due < F.col("_today")).alias("is_overdue")))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Share of the customers won in each month who buy in that and every later month."""
    months = (purchases.groupBy("customer_id").agg(F.collect_set(F.trunc("txn_date", "month")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    customers = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", customers.alias("n_customers"), "n_active",
                         (F.col("n_active") / customers).alias("retention"))
