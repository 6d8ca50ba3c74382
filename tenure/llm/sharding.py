"""Resharding that moves the fewest bytes, by minimum-cost flow.

The rows of every old shard are bundled into blocks, each a small part of a new shard, and a row too
large for that is a block of its own.  A flow from the old shards' sizes to the new shards' capacities
costs nothing for bytes that stay where they are and one unit for each byte that moves; its minimum says
how much of every old shard goes where.  Blocks then fill these amounts, largest first, and the shards
that gain or lose blocks are written anew.

The number of blocks depends on the number of shards only, so the plan fits on the driver for any table;
rows are dealt, numbered and written by Spark.

Rows: the size of a row is the UTF-8 length of its text (0 for null) plus ``ROW_BYTES``; a null old shard
is a shard of its own; exact repeats of a row are kept; an empty table gives no blocks and no files.
"""

from __future__ import annotations

import heapq
from collections.abc import Hashable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tenure.llm.numbering import numbered

ROW_BYTES = 16
#: A block holds at most about this share of a new shard.
BLOCK_SHARE = 1 / 256


def min_cost_flow(supply: dict[Hashable, int], capacity: dict[Hashable, int], cost) -> dict[tuple, int]:
    """Cheapest amounts (old, new) that ship all supplies within the capacities, by successive shortest paths.

    ``cost(old, new)`` is the price of one unit.  The capacities must hold the supplies.
    """
    old, new = list(supply), list(capacity)
    left, room, flow = dict(supply), dict(capacity), {}
    price = {("o", i): 0.0 for i in old} | {("n", j): 0.0 for j in new}
    while any(left.values()):
        # Dijkstra from all old shards with supply left, over costs reduced by the nodes' prices
        far = {("o", i): 0.0 for i in old if left[i]}
        best = {node: (0.0, None) for node in far}
        heap = [(0.0, str(node), node) for node in far]
        heapq.heapify(heap)
        done = set()
        while heap:
            d, _, node = heapq.heappop(heap)
            if node in done:
                continue
            done.add(node)
            kind, x = node
            steps = ([(("n", j), cost(x, j)) for j in new] if kind == "o"
                     else [(("o", i), -cost(i, x)) for i in old if flow.get((i, x))])
            for other, c in steps:
                reach = d + max(c + price[node] - price[other], 0.0)
                if other not in done and reach < best.get(other, (float("inf"),))[0]:
                    best[other] = (reach, node)
                    heapq.heappush(heap, (reach, str(other), other))
        end = min((("n", j) for j in new if room[j]), key=lambda n: best[n][0] + price[n])
        most = max(d for d, _ in best.values())
        for node in price:
            price[node] += min(best.get(node, (most,))[0], most)
        path, node = [], end
        while node is not None:
            path.append(node)
            node = best[node][1]
        path.reverse()
        pairs = list(zip(path[:-1], path[1:]))
        amount = min([left[path[0][1]], room[end[1]], *(flow[b[1], a[1]] for a, b in pairs if a[0] == "n")])
        for a, b in pairs:
            if a[0] == "o":
                flow[a[1], b[1]] = flow.get((a[1], b[1]), 0) + amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def assign_blocks(blocks: list[tuple[int | None, int, int]], shards: int) -> list[int]:
    """New shard of each block (old shard, block, bytes): fewest bytes moved, sizes near equal."""
    supply: dict = {}
    for old, _, size in blocks:
        supply[old] = supply.get(old, 0) + size
    total = sum(supply.values())
    capacity = {j: total // shards + (j < total % shards) for j in range(shards)}
    flow = min_cost_flow(supply, capacity, lambda i, j: 0.0 if i == j else 1.0)
    rest = {i: {} for i in supply}
    for (i, j), amount in flow.items():
        rest[i][j] = amount
    placed, load, late = [0] * len(blocks), [0] * shards, []
    for k in sorted(range(len(blocks)), key=lambda k: (-blocks[k][2], str(blocks[k][:2]))):
        old, _, size = blocks[k]
        to = max(rest[old], key=lambda j: (rest[old][j], -j), default=None)
        if to is None or rest[old][to] < size:
            late.append(k)
            continue
        rest[old][to] -= size
        placed[k] = to
        load[to] += size
    heap = [(size, j) for j, size in enumerate(load)]
    heapq.heapify(heap)
    for k in late:  # blocks that no amount holds whole, largest first into the emptiest shard
        size, j = heapq.heappop(heap)
        placed[k] = j
        heapq.heappush(heap, (size + blocks[k][2], j))
    return placed


def plan_shards(documents: DataFrame, old_shard: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``size`` to every row; ``old_shard`` names an integer column.

    Columns of the input that are called ``shard``, ``size`` or ``slot`` get ``old_`` before their name.
    """
    spark = documents.sparkSession
    clashing = {c: f"old_{c}" for c in documents.columns if c in ("shard", "size", "slot")}
    documents, old_shard = documents.withColumnsRenamed(clashing), clashing.get(old_shard, old_shard)
    sized = documents.withColumn("size", F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long") + ROW_BYTES)
    totals = sized.groupBy(F.col(old_shard).alias("old")).agg(F.sum("size").alias("size")).collect()
    limit = max(int(sum(r["size"] for r in totals) / shards * BLOCK_SHARE), 1)
    row_key = F.xxhash64("doc_id", "text")
    bundles = F.create_map(*[F.lit(x) for r in totals for x in (-1 if r["old"] is None else r["old"], r["size"] // limit + 1)]
                           ) if totals else F.create_map(F.lit(-1), F.lit(1))
    old = F.coalesce(F.col(old_shard), F.lit(-1))
    # a large row's block is its own key; bundles have small numbers
    blocked = sized.withColumn("__block", F.when(F.col("size") > limit, row_key).otherwise(F.pmod(row_key, F.get(F.array(bundles[old]), F.lit(0)))))
    blocks = blocked.groupBy(F.col(old_shard).alias("__old"), "__block").agg(F.sum("size").alias("bytes")).collect()
    placed = assign_blocks([(r["__old"], r["__block"], r["bytes"]) for r in blocks], shards)
    table = spark.createDataFrame([(r["__old"], r["__block"], j) for r, j in zip(blocks, placed)],
                                  "__old long, __block long, shard int")
    same = F.col(old_shard).eqNullSafe(F.col("__old")) & (blocked["__block"] == table["__block"])
    return blocked.join(F.broadcast(table), same).select(*documents.columns, "size", "shard")


def write_shards(planned: DataFrame, old_shard: str, path: str, all_shards: bool = False) -> None:
    """Write each shard that gains or loses rows to ``path``/shard=<n>, with ``slot`` numbering its rows from 0.

    ``all_shards`` also writes those that keep exactly their rows, as a first layout needs.
    """
    if not all_shards:
        moved = planned.where(~F.col(old_shard).eqNullSafe(F.col("shard")))
        affected = [r[0] for r in moved.select(F.explode(F.array(old_shard, "shard"))).distinct().collect()]
        planned = planned.where(F.col("shard").isin([x for x in affected if x is not None]))
    numbered(planned, ["shard"], ["doc_id", "size"], "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of all shards written to ``path``; ``schema`` is that of the planned rows and serves an empty table."""
    return spark.read.schema(StructType([*schema.fields, StructField("slot", LongType())])).parquet(path)
