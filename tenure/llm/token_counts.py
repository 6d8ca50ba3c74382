"""Token counts of whole texts without token ids.

The distinct pre-tokens of all texts are gathered first, and the pieces of each are counted once.  A document is
the frequencies of its pre-tokens; joined with these counts and summed up they give its number of tokens.

The counts of the pre-tokens that most tasks have met are broadcast, up to a size, so a frequent word is never
shuffled; only the occurrences of the others are joined by pre-token.

Rows: a null or empty text has 0 tokens; texts of any length are counted whole; repeated rows stay repeated; an
empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenure.llm.batches import bound_batches, text_slices, with_text
from tenure.llm.pretokens import pretoken_spans, word_start_encoder
from tenure.llm.words import ByteSums, text_buffer
from tenure.session import checkpoint_root

#: So many pre-tokens at most are broadcast with their counts (some 100 bytes each).
BROADCAST_ROWS = 1_000_000
#: A worker remembers so many pre-tokens that it has passed on; forgetting them only repeats some.
REMEMBERED = 500_000


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and offsets of texts, with the start, end and hash of every pre-token, and each text's bounds in them."""
    data, offsets = text_buffer(texts)
    starts, ends, first = pretoken_spans(data, offsets)
    # the model puts a space before a text itself: leave out the one that parts two pre-tokens
    inner = np.ones(len(starts), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    starts = starts + inner
    return data, offsets, starts, ends, ByteSums(data, fold=False).hashes(starts, ends).view(np.int64), first


def distinct_pretokens(texts: DataFrame) -> DataFrame:
    """Every distinct pre-token, and about how many tasks have met it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for part in text_slices(batches, "text"):
            data, _, starts, ends, keys, _ = _spans(part.column("text"))
            keys, at = np.unique(keys, return_index=True)
            new = ~np.isin(keys, seen, assume_unique=True)
            at, raw = at[new], data.tobytes()
            seen = np.concatenate((seen, keys[new])) if len(seen) < REMEMBERED else keys
            words = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], names=["pretoken"])

    return texts.mapInArrow(gather, "pretoken string").groupBy("pretoken").agg(F.count(F.lit(1)).alias("tasks"))


def piece_counts(pretokens: DataFrame, model: str) -> DataFrame:
    """key, tasks and number of pieces of every pre-token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_start_encoder(model)
        for part in text_slices(batches, "pretoken"):
            data, offsets = text_buffer(part.column("pretoken"))
            keys = ByteSums(data, fold=False).hashes(offsets[:-1], offsets[1:]).view(np.int64)
            pieces = pa.array(map(len, encode(part.column("pretoken").to_pylist())), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(keys), part.column("tasks"), pieces], names=["key", "tasks", "pieces"])

    return pretokens.mapInArrow(count, "key long, tasks long, pieces long")


def _least_tasks(pieces: DataFrame) -> int:
    """Pre-tokens met by this many tasks or more are few enough to be broadcast."""
    left, least = BROADCAST_ROWS, None
    for tasks, n in sorted(pieces.groupBy("tasks").count().collect(), reverse=True):
        if n > left:
            return tasks + 1
        left, least = left - n, tasks
    return least or 0


def pretoken_frequencies(texts: DataFrame) -> DataFrame:
    """The input's other columns with n_bytes, and the keys and frequencies of the text's pre-tokens."""
    keep = [c for c in texts.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            _, offsets, _, _, keys, first = _spans(part.column("text"))
            row = np.repeat(np.arange(part.num_rows), np.diff(first))
            order = np.lexsort((keys, row))
            row, keys = row[order], keys[order]
            head = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), dtype=bool), (row[1:] != row[:-1]) | (keys[1:] != keys[:-1]))))
            bounds = pa.array(np.searchsorted(row[head], np.arange(part.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (keys[head], np.diff(np.append(head, len(keys))))]
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.array(np.diff(offsets)), *lists],
                                             names=[*keep, "n_bytes", "keys", "times"])

    kinds = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.mapInArrow(measure, f"{kinds}, n_bytes long, keys array<long>, times array<long>")


def count_tokens(documents: DataFrame, model: str, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``, per row.

    ``model`` is the path of a sentencepiece model on every worker; begin and end tokens are not counted.
    """
    bound_batches(documents.sparkSession)
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    pieces = piece_counts(distinct_pretokens(with_text(rows, "text")), model).checkpoint()
    least = _least_tasks(pieces)
    frequent = F.broadcast(pieces.where(F.col("tasks") >= least).select("key", "pieces"))
    rare = pieces.where(F.col("tasks") < least).select("key", "pieces")

    # ids may repeat or be null, so a row is told apart by its place
    placed = with_text(rows.withColumn("row", F.monotonically_increasing_id()), "text", "row", "doc_id")
    texts = pretoken_frequencies(placed)
    words = texts.select("row", F.explode(F.arrays_zip("keys", "times")).alias("word")).select(
        "row", F.col("word.keys").alias("key"), F.col("word.times").alias("times"))
    known = texts.select("row", "doc_id", "n_bytes", F.explode_outer(F.arrays_zip("keys", "times")).alias("word")).join(
        frequent, F.col("word.keys") == F.col("key"), "left").groupBy("row", "doc_id", "n_bytes").agg(
        F.coalesce(F.sum(F.col("word.times") * F.col("pieces")), F.lit(0)).alias("n_tokens"))
    others = words.join(frequent, "key", "left_anti").join(rare, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    if rare.isEmpty():
        counted = known
    else:
        counted = known.join(others, "row", "left").withColumn("n_tokens", F.col("n_tokens") + F.coalesce("more", F.lit(0)))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
