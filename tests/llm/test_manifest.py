"""The Merkle manifest against a tree folded in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tenure.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of digests, and the siblings of each of them from below."""
    place, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            siblings[leaf] += nodes[at ^ 1:(at ^ 1) + 1]
            place[leaf] = at // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 3, "": 1, "de": 37, "en": 64, "é": 2}
    out = [(i * 7 % 1009, lang, None if i % 11 == 0 else f"text {i} é", "other") for lang, n in sizes.items() for i in range(n)]
    out = [(1000 * k + r[0], *r[1:]) for k, r in enumerate(out)]
    return [*out, out[50], (out[60][0], "en", "same id", None), (None, "en", "no id", None)]


@pytest.mark.parametrize("block_levels", [2, 12])
def test_proofs_are_those_of_a_plain_tree(spark, rows, block_levels):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, leaf string")
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    later = F.when(F.col("doc_id") % 5 == 0, manifest.row_digest(F.col("doc_id"), F.lit("changed")))
    got = manifest.build_manifest(docs, "doc_id", F.col("lang"), leaf, later, block_levels).collect()

    groups = defaultdict(list)
    for id, lang, text, _ in rows:
        groups[lang].append((id is not None, id or 0, digest(written(id), written(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    want = [(id if known else None, leaf, trees[g][0], root, siblings + top)
            for g, top in zip(order, above) for (known, id, leaf), siblings in zip(sorted(groups[g]), trees[g][1])]
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [s[1:] for s in r.proof if s]) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)
    for r in got:
        assert manifest.fold(r.leaf, r.proof) == root
        assert (r.folded_root == root) == (r.doc_id is None or r.doc_id % 5 != 0)


def test_an_empty_table_has_an_empty_manifest(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.build_manifest(docs, "doc_id", F.col("lang"), manifest.row_digest(F.col("text"))).count() == 0
