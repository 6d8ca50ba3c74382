"""Merkle manifest of a dataset: a digest of every row, a root over all of them, and each row's proof.

Rows of one group are the leaves of a tree, in ascending order of their id.  On every level two consecutive
nodes become the digest of both, and a last one alone the digest of itself, until one remains.  The roots of
the groups are in turn the leaves of the tree on top, in ascending order of the group with null first.

A node carries the interval of leaf ranks that it covers.  Blocks of 2 ** ``BLOCK_LEVELS`` leaves are folded
within a task; above them nodes are rows, and a block finds its ancestors on every level by joining its first
rank with the intervals of that level.  What a parent's interval has beyond the child's own names the sibling.

Rows: nulls are told apart from every text; rows with the same id come in the order of their digests; an id
may be null (first); an empty table has an empty manifest; columns that are not named play no part.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tenure.operators.sequences import global_positions

BLOCK_LEVELS = 12
#: So many groups at most are broadcast to the rows (about 100 bytes each).
BROADCAST_GROUPS = 100_000
_NODE = "tree string, size long, level int, lo long, hi long, digest string"


def row_digest(*values: Column) -> Column:
    """Digest of values of which each is written as its length in bytes, a colon and its text, or as - if null."""
    text = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest_of(*digests: str) -> str:
    """Digest of a run of nodes."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def fold(leaf: str, proof: list[str]) -> str:
    """The root that follows from a leaf and its proof.

    A step of a proof is ``<`` and the digest of the sibling before the node, ``>`` and that of the sibling
    after it, or empty where the node has none.
    """
    for step in proof:
        leaf = digest_of(step[1:], leaf) if step[:1] == "<" else digest_of(leaf, step[1:])
    return leaf


def _height(size: int) -> int:
    return (size - 1).bit_length()


def _levels(digests: list[str], count: int) -> list[list[str]]:
    """The digests of a level and of so many levels above it."""
    levels = [digests]
    for _ in range(count):
        below = levels[-1]
        levels.append([digest_of(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def _nodes_above(levels_up: int, top_only: bool = False):
    """A function from the nodes of one level in a block to those above them, or only to the block's own node."""

    def climb(block: pa.Table) -> pa.Table:
        rows = block.sort_by("lo").to_pydict()
        tree, size, level, first = (rows[c][0] for c in ("tree", "size", "level", "lo"))
        levels = _levels(rows["digest"], min(levels_up, _height(size) - level))
        out = []
        for up in range(len(levels) - 1 if top_only else 1, len(levels)):
            width = 1 << (level + up)
            out += [(tree, size, level + up, first + i * width, min(first + (i + 1) * width, size), digest)
                    for i, digest in enumerate(levels[up])]
        names = ["tree", "size", "level", "lo", "hi", "digest"]
        types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return climb


def _ranked(leaves: DataFrame, order: list[str], block_levels: int) -> tuple[DataFrame, DataFrame]:
    """Leaves with their rank and the size of their tree, and the trees; a large tree is ranked by many tasks."""
    placed = global_positions(leaves, ["tree", *order])
    trees = placed.groupBy("tree").agg(F.min("pos").alias("__first"), F.count(F.lit(1)).alias("size")).checkpoint()
    few = trees.count() <= BROADCAST_GROUPS
    ranked = placed.join(F.broadcast(trees) if few else trees, "tree").withColumn("lo", F.col("pos") - F.col("__first"))
    return ranked.drop("pos", "__first").withColumn("block", F.shiftright("lo", block_levels)), trees


def _upper_nodes(leaves: DataFrame, largest: int, block_levels: int) -> DataFrame:
    """The node of every block and all nodes above the blocks."""
    level = leaves.select("tree", "size", F.lit(0).alias("level"), "lo", "digest", "block")
    level = level.groupBy("tree", "block").applyInArrow(_nodes_above(block_levels, top_only=True), _NODE).checkpoint()
    nodes = level
    for done in range(block_levels, _height(largest), block_levels):
        block = F.shiftright("lo", done + block_levels).alias("block")
        below = level.where((F.col("level") == done) & (F.col("size") > 1 << done)).select("*", block)
        level = below.groupBy("tree", "block").applyInArrow(_nodes_above(block_levels), _NODE).checkpoint()
        nodes = nodes.unionByName(level)
    return nodes


def _block_proofs(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The proof of every block's node within its tree: (tree, block, above)."""
    named = lambda who: nodes.select(*[F.col(c).alias(f"{who}_{c}") for c in ("tree", "level", "lo", "hi", "digest")])
    blocks = nodes.where((F.col("level") == block_levels) & (F.col("size") > 1 << block_levels))
    height = F.length(F.bin(F.col("size") - 1))
    climbing = blocks.select("tree", F.col("lo").alias("rank"), F.explode(F.sequence(F.lit(block_levels), height - 1)).alias("step"))

    def ancestor(who: str, level: Column) -> Column:
        bucket = F.expr(f"shiftright({who}_lo, {who}_level) = shiftright(rank, {who}_level)")
        holds = (F.col(f"{who}_lo") <= F.col("rank")) & (F.col("rank") < F.col(f"{who}_hi"))
        return (F.col("tree") == F.col(f"{who}_tree")) & (F.col(f"{who}_level") == level) & bucket & holds

    lines = climbing.join(named("own"), ancestor("own", F.col("step"))).join(named("parent"), ancestor("parent", F.col("step") + 1))
    after = F.col("own_lo") == F.col("parent_lo")
    rest = lines.select("tree", "rank", "step", after.alias("after"),
                        F.when(after, F.col("own_hi")).otherwise(F.col("parent_lo")).alias("from"),
                        F.when(after, F.col("parent_hi")).otherwise(F.col("own_lo")).alias("to"))
    sibling = named("sib")
    found = rest.join(sibling, (F.col("tree") == F.col("sib_tree")) & (F.col("step") == F.col("sib_level"))
                      & (F.col("from") == F.col("sib_lo")) & (F.col("to") == F.col("sib_hi")), "left")
    step = F.coalesce(F.concat(F.when(F.col("after"), ">").otherwise("<"), "sib_digest"), F.lit(""))
    steps = found.groupBy("tree", F.shiftright("rank", block_levels).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("step", step.alias("sibling")))).alias("steps"))
    return steps.select("tree", "block", F.col("steps.sibling").alias("above"))


def _prove(block_levels: int):
    """A function that gives each leaf of a block its proof, and the root that follows from it and the digest to be checked."""

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("lo")
        digests, checked = leaves.column("digest").to_pylist(), leaves.column("checked").to_pylist()
        size, (info,) = leaves.column("size")[0].as_py(), block.to_pylist()
        levels, proofs = _levels(digests, min(block_levels, _height(size))), []
        for rank in range(len(digests)):
            proof = []
            for nodes in levels[:-1]:
                sibling = rank ^ 1
                proof.append((">" if sibling > rank else "<") + nodes[sibling] if sibling < len(nodes) else "")
                rank >>= 1
            proofs.append(proof + (info["above"] or []) + info["beyond"])
        folded = [fold(new or old, proof) for new, old, proof in zip(checked, digests, proofs)]
        return pa.table({"id": leaves.column("id"), "leaf": leaves.column("digest"), "subroot": [info["subroot"]] * len(digests),
                         "root": [info["root"]] * len(digests), "proof": proofs, "folded_root": folded})

    return prove


def _proofs(leaves: DataFrame, block_levels: int, on_top: bool = False) -> DataFrame:
    """Proofs of leaves (id, tree, digest, checked) through their own tree and that on top of all trees."""
    ranked, trees = _ranked(leaves, ["id", "digest"], block_levels)
    nodes = _upper_nodes(ranked, trees.agg(F.max("size")).first()[0] or 1, block_levels)
    roots = nodes.where((F.col("lo") == 0) & (F.col("hi") == F.col("size"))).select("tree", F.col("digest").alias("subroot"))
    if on_top:
        roots = roots.select("*", F.col("subroot").alias("root"), F.array().cast("array<string>").alias("beyond"))
    else:
        groups = roots.select(F.col("tree").alias("id"), F.lit("").alias("tree"), F.col("subroot").alias("digest"),
                              F.lit(None).cast("string").alias("checked"))
        roots = _proofs(groups, block_levels, on_top=True).select(
            F.col("id").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("beyond"))
    blocks = ranked.select("tree", "block").distinct().join(_block_proofs(nodes, block_levels), ["tree", "block"], "left")
    blocks = blocks.join(roots, "tree").select(F.col("tree").alias("of_tree"), F.col("block").alias("at"), "above", "beyond", "subroot", "root")
    columns = (f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, "
               "proof array<string>, folded_root string")
    return ranked.groupBy("tree", "block").cogroup(blocks.groupBy("of_tree", "at")).applyInArrow(_prove(block_levels), columns)


def build_manifest(rows: DataFrame, key: str, group: Column, digest: Column, checked: Column | None = None,
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """For every row: its key, leaf digest, subroot (of its group), root, proof and folded_root.

    ``folded_root`` follows from the proof and ``checked``, the digest of the row as it is found later (default,
    and where null: the leaf itself); it equals ``root`` only if the row is unchanged.
    """
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = rows.select(F.col(key).alias("id"), tree.alias("tree"), digest.alias("digest"),
                         (F.lit(None) if checked is None else checked).cast("string").alias("checked"))
    return _proofs(leaves, block_levels).withColumnRenamed("id", key)
