"""Near duplicates: an n-gram Jaccard join with Bayesian pruning of candidates.

Documents with the same set of word shingles form a class.  Classes whose MinHash values agree in a whole
band are candidates.  Their values are compared a few at a time; after each step a pair is dropped if, given
the agreements so far, the probability that its similarity reaches the threshold is below a tolerance.  The
similarity of all pairs that remain is computed exactly from their shingles.

A large bucket is cut into chunks, and every two chunks meet in a task of their own, so no task holds a
whole bucket and no pair becomes a row: tasks return how many links a class has, and with whom it is
connected.  A pair that shares several bands is counted in the first of them.

Rows: a text without words is a class of its own; a text of fewer words than a shingle is one shingle;
repeated rows and equal texts are copies of each other; a row without doc_id has a class only if a copy with
one exists; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenure.llm.batches import bound_batches, text_slices, with_text
from tenure.llm.components import connected_components
from tenure.llm.words import hash_words, shingle_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 30, 5
#: So low that pruning drops fewer pairs at the threshold than the bands miss.
TOLERANCE = 1e-7
#: Chunk of a bucket: so many classes, and so many shingles, at most on average.
CHUNK_CLASSES, CHUNK_SHINGLES = 256, 500_000
#: A list of classes up to this length is broadcast (16 bytes each).
BROADCAST_ROWS = 1_000_000

_FACTORS = np.random.default_rng(5).integers(0, 2**31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(6).integers(0, 2**32, BANDS * BAND_VALUES, dtype=np.uint32)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text in ascending order."""
    shingles, bounds = shingle_hashes(*hash_words(texts), SHINGLE_WORDS)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.unique(shingles[start:end])


def _class_of(own: np.ndarray) -> int | None:
    """A 64-bit name for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True) if len(own) else None


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One byte of every MinHash value of each set (which must not be empty)."""
    out = np.zeros((len(sets), len(_FACTORS)), dtype=np.uint8)
    if not sets:
        return out
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    heads = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        lowest = np.minimum.reduceat(flat * factor + shift, heads)
        out[:, k] = (lowest * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def least_agreements(threshold: float = THRESHOLD, tolerance: float = TOLERANCE, step: int = BAND_VALUES) -> np.ndarray:
    """After each ``step`` values: how many must agree for the posterior of reaching ``threshold`` to keep a pair.

    The prior of the similarity is uniform; one byte also agrees by chance once in 256 times.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    agree = similarity + (1 - similarity) / 256
    out = []
    for n in range(step, len(_FACTORS) + 1, step):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(agree) + (n - m) * np.log1p(-agree)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        posterior = weight[:, similarity >= threshold].sum(axis=1) / weight.sum(axis=1)
        out.append(int(np.argmax(posterior >= tolerance)))
    return np.array(out)


_LEAST = least_agreements()


def surviving_pairs(values: np.ndarray, i: np.ndarray, j: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Which of the pairs (i, j) pass the incremental comparison and share ``band`` (given per pair) as their first."""
    alive, agreed = np.arange(len(i)), np.zeros(len(i), dtype=np.int64)
    for k, least in enumerate(_LEAST):
        part = slice(k * BAND_VALUES, (k + 1) * BAND_VALUES)
        same = (values[i[alive], part] == values[j[alive], part]).sum(axis=1)
        agreed = agreed + same
        earlier = (same == BAND_VALUES) & (band[alive] > k)
        keep = (agreed >= least) & ~earlier
        alive, agreed = alive[keep], agreed[keep]
    return alive


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole units (rows come sorted by unit), with the bounds of the units in them."""
    held: pa.Table | None = None

    def bounds(rows: pa.Table) -> np.ndarray:
        keys = [rows.column(c).to_numpy() for c in ("bucket", "a", "b")]
        change = np.zeros(max(rows.num_rows - 1, 0), dtype=bool)
        for k in keys:
            change |= k[1:] != k[:-1]
        return np.concatenate(([0], np.flatnonzero(change) + 1, [rows.num_rows]))

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        at = bounds(held)
        if len(at) > 2:
            yield held.slice(0, int(at[-2])).combine_chunks(), at[:-1]
            held = held.slice(int(at[-2])).combine_chunks()
    if held is not None:
        yield held, bounds(held)


def _pairs(rows: pa.Table, at: np.ndarray, most: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within each unit, in portions; a unit of two chunks pairs only rows of different chunks."""
    ends = np.repeat(at[1:], np.diff(at))
    row = np.arange(rows.num_rows)
    partners = ends - row - 1
    crossed = rows.column("a").to_numpy() != rows.column("b").to_numpy()
    chunk = rows.column("chunk").to_numpy()
    portion = np.cumsum(partners) // most
    for part in np.split(row, np.flatnonzero(np.diff(portion)) + 1):
        i = np.repeat(part, partners[part])
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(partners[part]) - partners[part], partners[part])
        keep = ~crossed[i] | (chunk[i] != chunk[j])
        yield i[keep], j[keep]


def _values(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(rows.num_rows, -1)


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows that have a partner left in their unit."""
    for rows, at in _whole_units(batches):
        values, band = _values(rows), rows.column("band").to_numpy()
        left = np.zeros(rows.num_rows, dtype=bool)
        for i, j in _pairs(rows, at):
            kept = surviving_pairs(values, i, j, band[i])
            left[i[kept]] = left[j[kept]] = True
        yield from rows.filter(pa.array(left)).combine_chunks().to_batches()


def exact_similarity(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the pairs (i, j) of sets."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) <= 6:
        common = np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(i.tolist(), j.tolist())])
    else:
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), seen[column] > 1
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        product = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, 4096):
            here = (column >= start) & (column < start + 4096)
            block = np.zeros((len(sets), 4096), dtype=np.float32)
            block[row[here], column[here] - start] = 1
            product += block @ block.T
        common = product[i, j].astype(np.int64)
    return common / (sizes[i] + sizes[j] - common)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every class of a unit: the documents linked with it there, and the smallest class it is connected to there."""
    for rows, at in _whole_units(batches):
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
            unit = rows.slice(start, end - start)
            name = unit.column("class").to_numpy()
            _, only = np.unique(name, return_index=True)  # ascending, and without repeats of a document id
            unit, name = unit.take(pa.array(only)), name[only]
            copies = unit.column("copies").to_numpy()
            values, band = _values(unit), unit.column("band").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in unit.column("shingles").to_pylist()]
            links, root = np.zeros(len(name), dtype=np.int64), np.arange(len(name))
            for i, j in _pairs(unit, np.array([0, len(name)])):
                kept = surviving_pairs(values, i, j, band[i])
                i, j = i[kept], j[kept]
                if len(i):
                    near = exact_similarity(sets, i, j) >= THRESHOLD
                    i, j = i[near], j[near]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                before = None
                while before is None or (before != root).any():
                    before = root.copy()
                    low = np.minimum(root[i], root[j])
                    np.minimum.at(root, i, low)
                    np.minimum.at(root, j, low)
                    root = root[root]
            linked = links > 0
            found.append((name[linked], links[linked], name[root[linked]]))
        if found:
            columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, names=["class", "links", "root"])


def _sketch(documents: DataFrame) -> DataFrame:
    """doc_id, class, number of shingles and signature of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2 << 20):
            sets = list(_sets(part.column("text")))
            values = iter(signatures([s for s in sets if len(s)]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([_class_of(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([next(values).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "class", "n", "signature"])

    return with_text(documents, "text", "doc_id").mapInArrow(sketch, "doc_id long, class long, n long, signature binary")


def _shingles(documents: DataFrame) -> DataFrame:
    """class and sorted shingle hashes of every document."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = list(_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_class_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["class", "shingles"])

    return documents.select("text").mapInArrow(shingles, "class long, shingles binary")


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """For every document its class_id, the smallest doc_id that it is connected to, and n_links.

    ``n_links`` counts the other documents with a similarity of ``THRESHOLD`` or more.  ``documents`` needs an
    integer doc_id and a text.
    """
    bound_batches(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = _sketch(documents).checkpoint()
    classes = (sketches.where(F.col("class").isNotNull()).groupBy("class")
               .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"),
                    F.first("signature").alias("signature")))
    classes = classes.checkpoint()

    band = lambda k: F.substring("signature", k * BAND_VALUES + 1, BAND_VALUES)
    buckets = F.array(*(F.xxhash64(F.lit(k), band(k)) for k in range(BANDS)))
    members = classes.where(F.col("first_id").isNotNull()).select("class", "n", F.posexplode(buckets).alias("band", "bucket"))
    chunks = F.greatest(F.ceil(F.count(F.lit(1)) / CHUNK_CLASSES), F.ceil(F.sum("n") / CHUNK_SHINGLES)).cast("long")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), chunks.alias("chunks")).where("size > 1")
    own = F.pmod(F.xxhash64("class"), F.least("chunks", "size"))
    others = F.sequence(F.lit(0).cast("long"), F.least("chunks", "size") - 1)
    units = (members.join(shared, "bucket").select("class", "band", "bucket", own.alias("chunk"), F.explode(others).alias("other"))
             .select("class", "band", "bucket", "chunk", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b")))

    columns = "bucket long, a long, b long, chunk long, band int, class long, copies long, signature binary"
    by_unit = lambda rows: rows.repartition("bucket", "a", "b").sortWithinPartitions("bucket", "a", "b")
    candidates = by_unit(units.join(classes.select("class", "copies", "signature"), "class").select(
        "bucket", "a", "b", "chunk", "band", "class", "copies", "signature")).mapInArrow(_prune, columns).checkpoint()

    needed = candidates.select("class").distinct().join(classes.select("class", "first_id"), "class").select(
        F.col("first_id").alias("doc_id")).distinct().checkpoint()
    few = needed.count() <= BROADCAST_ROWS
    texts = documents.join(F.broadcast(needed) if few else needed, "doc_id", "left_semi")
    verified = by_unit(candidates.join(_shingles(texts), "class")).mapInArrow(
        _verify, "class long, links long, root long").checkpoint()

    roots = connected_components(verified.select(F.col("class").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("class").agg(F.sum("links").alias("links"))
    joined = (classes.select("class", "first_id", "copies").join(roots.withColumnRenamed("node", "class"), "class", "left")
              .join(links, "class", "left").withColumn("root", F.coalesce("root", "class")))
    joined = joined.checkpoint()
    names = joined.groupBy("root").agg(F.min("first_id").alias("class_id")).checkpoint()  # so that a large group can be split
    result = joined.join(names, "root").select(
        "class", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sketches.select("doc_id", "class").join(result, "class", "left").select(
        "doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of every class, that with the smallest doc_id, with its own columns.

    Different texts under one doc_id, and different texts without one, stay apart.
    """
    linked = link_near_duplicates(documents)
    kept = (linked.where(F.col("doc_id").isNull() | (F.col("doc_id") == F.col("class_id")))
            .groupBy(F.col("doc_id").alias("__id")).agg((F.count(F.lit(1)) > 1).alias("__repeated")).checkpoint())
    rows = documents.join(kept, documents["doc_id"].cast("long").eqNullSafe(kept["__id"]))
    once = rows.where(~F.col("__repeated"))
    if kept.where("__repeated").isEmpty():
        return once.select(documents.columns)
    return once.unionAll(rows.where("__repeated").dropDuplicates(["doc_id", "text"])).select(documents.columns)
