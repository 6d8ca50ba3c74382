"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenure.llm import hard_negatives
from tenure.llm.hard_negatives import Bucket, mine_hard_negatives

SCHEMA = "vec_id long, v array<double>, label long, rank string, steps string"


def make_vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((3, 8))
    rows = []
    for i in range(600):
        label = int(rng.integers(0, 3))
        v = (centres[label] * 0.4 + rng.standard_normal(8) * 0.5) * (1 + 5 * (i % 13 == 0))
        rows.append((i, np.round(v, 1).tolist(), label, "a", "b"))  # rounded, so that many scores tie
    odd = [(700, None, 1), (701, [1.0] * 8, None), (None, [1.0] * 8, 1), (702, [1.0, None] * 4, 1), (703, [float("nan")] * 8, 1),
           (704, [float("inf")] * 8, 2), (705, [0.0] * 8, 2), (706, [0.5, 1.0], 0), (710, [], 1), (720, [3.0] * 8, 9)]
    return rows + rows[20:25] + [(*r, None, None) for r in odd]


def plain(rows, every: int, count: int = 5) -> list[tuple]:
    seen = {}
    for id, v, label, *_ in rows:
        if None not in (id, v, label) and all(x is not None and np.isfinite(x) for x in v):
            seen[id] = label, np.floor(256 * np.array(v + [0.0] * (8 - len(v)))).astype(int)
    ids, out = sorted(seen), []
    for anchor in (i for i in ids if i % every == 0):
        label, vector = seen[anchor]
        ranked = sorted((-int(seen[i][1] @ vector), i) for i in ids if i != anchor)
        for p, positive in [x for x in ranked if seen[x[1]][0] == label][:count]:
            fit = [(-n, i) for n, i in ranked if seen[i][0] != label and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(anchor, positive, k + 1, i, -p, n) for k, (n, i) in enumerate(fit[:count])]
    return out


@pytest.mark.parametrize("chunk_rows", [40, 4096])
def test_negatives_are_those_of_a_full_comparison(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", (chunk_rows, chunk_rows))
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", chunk_rows)
    rows = make_vectors()
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(frame, F.col("vec_id"), F.col("v"), F.col("label"), F.col("vec_id") % 5 == 0)
    want = plain(rows, 5)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == sorted(want)
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id"), F.col("v"), F.col("label"), F.lit(True)).count() == 0


def test_coordinate_ranges_leave_out_only_what_scores_less():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((2000, 8))
    vectors *= rng.uniform(1, 1.2, (2000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    bucket = Bucket(np.arange(2000), np.zeros(2000, dtype=int), vectors)
    for anchor in vectors[:50]:
        scores = bucket.vectors @ anchor
        least = float(np.sort(scores)[-10])
        kept = bucket.candidates(anchor, least)
        assert kept[scores >= least].all() and kept.mean() < 0.5
        assert bucket.candidates(anchor, -1e9).all()
