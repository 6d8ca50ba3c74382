"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are rounded down to whole steps, so scores (inner products) are exact integers.  Rows lie in buckets of
similar length.  A bucket holds, per coordinate, its rows sorted by that coordinate's share of their length.  For
an anchor and a least score, the angle that a row may have to the anchor bounds the row's share of every
coordinate; the ranges of the anchor's largest coordinates are intersected, and only what is left is scored.
Buckets whose longest row cannot reach the least score are never sent to the anchor.

Large buckets are cut into chunks and the anchors into parts; each chunk meets each part in a task of its own.

Rows: a null id, label or vector, and a vector with a null or non-finite component, take no part; equal rows count
once; rows under one id are never partners, and an anchor that has several takes the smallest; ties go to the
smaller id; a shorter vector is filled up with zeros; components and scores are held within the limits below;
an empty table, and an anchor without positives, give no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tenure.session import shuffle_partitions

FOCUS = 6
SEEDS = 64
LENGTH_RATIO = 1.25
CHUNK_ROWS = 4_096, 65_536
PART_ANCHORS = 65_536
#: Sizes up to which a component (in steps) and a score are told apart.
MOST_STEPS, MOST_SCORE = 2.0**40, 2**50


def _quantised(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[pa.RecordBatch]:
    """id, label, the vector in whole steps as bytes, and its length."""
    for batch in batches:
        vectors = batch.column("vector")
        flat, bounds = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.zeros(len(vectors) + 1, dtype=np.int64)
        bounds[1:] = np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))
        whole = np.clip(np.floor(steps * flat), -MOST_STEPS, MOST_STEPS)
        squares = np.concatenate(([0.0], np.cumsum(whole * whole)))
        data = [whole[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        lengths = np.sqrt(np.maximum(squares[bounds[1:]] - squares[bounds[:-1]], 0))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(data, pa.binary()), pa.array(lengths)],
                                         names=["id", "label", "steps", "length"])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for row, data in zip(out, column.to_pylist()):
        row[:len(data) // 8] = np.frombuffer(data)
    return out


class Bucket:
    """Rows of similar length with a sorted list for every coordinate that was asked for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.labels, self.vectors, self.lengths = ids[order], labels[order], vectors[order], lengths[order]
        self.of_label = {label: np.flatnonzero(self.labels == label) for label in np.unique(labels).tolist()}
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self._lists:
            share = self.vectors[:, coordinate] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(share)
            self._lists[coordinate] = share[order], order
        return self._lists[coordinate]

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """A mask of all rows that may score ``least`` or more with the anchor."""
        length, everyone = np.sqrt(anchor @ anchor), np.ones(len(self.ids), dtype=bool)
        reach = length * (self.lengths[0] if least > 0 else self.lengths[-1])
        if reach == 0:
            return everyone if least <= 0 else ~everyone
        if least > reach * (1 + 1e-9):
            return ~everyone
        widest = np.arccos(np.clip(least / reach, -1, 1))
        hits = np.zeros(len(self.ids), dtype=np.int8)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        for coordinate in focus.tolist():
            own = np.arccos(np.clip(anchor[coordinate] / length, -1, 1))
            low, high = np.cos(min(np.pi, own + widest)) - 1e-7, np.cos(max(0.0, own - widest)) + 1e-7
            shares, rows = self._list(coordinate)
            hits[rows[np.searchsorted(shares, low):np.searchsorted(shares, high, "right")]] += 1
        return hits == len(focus)

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.vectors[rows] @ anchor, -MOST_SCORE, MOST_SCORE).astype(np.int64)

    def first(self, rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Places of the highest scores, ties by id."""
        kept = np.arange(len(rows))
        if len(rows) > 8 * count:
            kept = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return kept[np.lexsort((self.ids[rows[kept]], -scores[kept]))[:count]]


def _positives(bucket: Bucket, anchor: dict, vector: np.ndarray, count: int) -> Iterator[tuple]:
    """The rows of the anchor's label that score highest."""
    own = bucket.of_label.get(anchor["label"], np.array([], dtype=np.int64))
    own = own[bucket.ids[own] != anchor["id"]]
    if len(own) > SEEDS:
        least = np.sort(bucket.scores(vector, own[:SEEDS]))[-count]
        own = own[bucket.candidates(vector, float(least))[own]]
    scores = bucket.scores(vector, own)
    for k in bucket.first(own, scores, count).tolist():
        yield anchor["id"], int(bucket.ids[own[k]]), int(scores[k])


def _negatives(bucket: Bucket, anchor: dict, vector: np.ndarray, count: int, share: Fraction) -> Iterator[tuple]:
    """For each positive, the rows of other labels that score highest without exceeding it."""
    rows = np.flatnonzero(bucket.candidates(vector, anchor["least"]) & (bucket.labels != anchor["label"]) & (bucket.ids != anchor["id"]))
    scores = bucket.scores(vector, rows)
    for positive in anchor["positives"]:
        most = positive["score"]
        fit = np.flatnonzero((share.numerator * most <= share.denominator * scores) & (scores <= most))
        for k in fit[bucket.first(rows[fit], scores[fit], count)].tolist():
            yield anchor["id"], positive["id"], int(bucket.ids[rows[k]]), most, int(scores[k])


def _meet(search: Callable, names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that searches a chunk of rows for every anchor of a part."""

    def meet(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            rows = rows.select(["id", "label", "steps"]).combine_chunks().group_by(["id", "label", "steps"]).aggregate([])
            width = max(len(v) for side in (rows, anchors) for v in side.column("steps").to_pylist()) // 8
            bucket = Bucket(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("steps"), width))
            vectors = _matrix(anchors.column("steps"), width)
            for anchor, vector in zip(anchors.drop_columns(["steps"]).to_pylist(), vectors):
                found += search(bucket, anchor, vector)
        columns = list(zip(*found)) if found else [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    return meet


def mine_hard_negatives(vectors: DataFrame, id: Column, vector: Column, label: Column, is_anchor: Column,
                        positives: int = 5, negatives: int = 5, share: Fraction = Fraction(4, 5), steps: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the rows of its label that score highest.  The negatives of a positive are the rows
    of other labels that score highest among those from ``share`` of its score up to the score itself.
    """
    rows = vectors.select(id.cast("long").alias("id"), label.cast("long").alias("label"), vector.cast("array<double>").alias("vector"),
                          is_anchor.alias("is_anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    columns = "id long, label long, steps binary, length double"
    quantise = lambda part: part.select("id", "label", "vector").mapInArrow(lambda batches: _quantised(batches, steps), columns)
    # a bucket holds lengths that differ by less than the ratio; there are some thousand different ones at most
    bucket = F.floor(F.log(F.greatest("length", F.lit(0.5))) / F.log(F.lit(LENGTH_RATIO))).cast("int")
    stored = quantise(rows).withColumn("bucket", bucket).checkpoint()
    anchors = quantise(rows.where("is_anchor")).groupBy("id").agg(F.min(F.struct("label", "steps", "length")).alias("a")).select("id", "a.*").checkpoint()

    sizes = stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).collect()
    if not sizes:
        return stored.select(*[F.lit(None).cast(t).alias(c) for c, t in _MINED]).where(F.lit(False))
    spark = vectors.sparkSession
    chunk_rows = min(max(sum(s.n for s in sizes) // (2 * shuffle_partitions(spark)), CHUNK_ROWS[0]), CHUNK_ROWS[1])
    chunks = spark.createDataFrame([(s.bucket, -(-s.n // chunk_rows)) for s in sizes], "bucket int, chunks long")
    parts = max(1, -(-anchors.count() // PART_ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    dealt = stored.join(F.broadcast(chunks), "bucket").select(
        "id", "label", "steps", "bucket", F.pmod(F.xxhash64("id"), "chunks").alias("chunk"), every(F.lit(parts)).alias("part"))

    targets = F.array(*[F.struct(F.lit(s.bucket).alias("bucket"), F.lit(-(-s.n // chunk_rows)).cast("long").alias("chunks"),
                                 F.lit(s.longest).alias("longest")) for s in sizes])

    def search(asked: DataFrame, within: Callable[[Column], Column], kernel: Callable, names: list[str]) -> DataFrame:
        """Let every anchor meet the chunks of the buckets whose longest row is within its reach."""
        sent = asked.withColumn("to", F.explode(F.filter(targets, lambda b: within(b["longest"])))).select(
            *asked.columns, F.col("to.bucket").alias("to_bucket"), every(F.col("to.chunks")).alias("to_chunk"),
            F.pmod(F.xxhash64("id"), F.lit(parts)).alias("to_part"))
        cells = dealt.groupBy("part", "bucket", "chunk").cogroup(sent.groupBy("to_part", "to_bucket", "to_chunk"))
        return cells.applyInArrow(_meet(kernel, names), ", ".join(f"{n} long" for n in names))

    best = lambda *group, score, other: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), other))
    near = search(anchors, lambda longest: F.lit(True), lambda b, a, v: _positives(b, a, v, positives), ["anchor_id", "id", "score"])
    near = near.withColumn("rank", best("anchor_id", score="score", other="id")).where(F.col("rank") <= positives)
    # only a positive that scores zero or more can have negatives
    near = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"),
                                                             (F.min("score") * float(share)).alias("least"))
    asked = anchors.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id").checkpoint()
    hard = search(asked, lambda longest: F.col("length") * longest * (1 + 1e-9) >= F.col("least"),
                  lambda b, a, v: _negatives(b, a, v, negatives, share),
                  ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    ranked = hard.withColumn("rank", best("anchor_id", "positive_id", score="negative_score", other="negative_id"))
    return ranked.where(F.col("rank") <= negatives).select(*[c for c, _ in _MINED])


_MINED = [("anchor_id", "long"), ("positive_id", "long"), ("rank", "int"), ("negative_id", "long"), ("positive_score", "long"),
          ("negative_score", "long")]
