"""Packing tokenised documents into fixed windows by a non-negative least squares plan.

Documents are cut at multiples of the window, so all but the last piece of each fill a window.
The histogram of the remaining piece lengths is then explained by shallow combinations of two or
three lengths that fill a window: non-negative least squares gives how often each is used, the
counts are rounded down to what the histogram holds, and the pieces left over are packed greedily,
longest first into the fullest window they fit.  The plan works on the histogram, whose size is
that of a window, whatever the number of documents; the pieces are then matched to it by a join.

Rows: a null or empty text is a document of the end token alone; repeated rows are packed each;
an empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenure.llm.batches import bound_batches, text_slices, with_text
from tenure.llm.numbering import numbered
from tenure.llm.pretokens import pretoken_spans, worker_store
from tenure.llm.words import text_buffer


def tokenise_pieces(documents: DataFrame, tokenizer: str, window: int, end_id: int = 0) -> DataFrame:
    """Token ids of every document and its end token, cut at multiples of ``window``.

    One row per piece: doc_id, start, length, doc_tokens and ids (little-endian unsigned 32-bit).
    ``tokenizer`` is the path of a byte-level ``tokenizers`` file on every worker.
    """
    bound_batches(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = worker_store(tokenizer)
        for part in text_slices(batches, "text"):
            data, offsets = text_buffer(part.column("text"))
            starts, ends, first = pretoken_spans(data, offsets)
            places = store.find(data, starts, ends)
            sums = np.concatenate(([0], np.cumsum(store.counts[places])))
            bounds = sums[first]
            ids = np.insert(store.ids_of(places), bounds[1:], end_id).astype("<u4")
            bounds += np.arange(len(bounds))
            tokens = np.diff(bounds)
            pieces = -(-tokens // window)
            row = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(tokens[row] - start, window)
            at = 4 * (bounds[row] + start)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(tokens[row]),
                 pa.LargeBinaryArray.from_buffers(
                     pa.large_binary(), len(row), [None, pa.py_buffer(np.append(at, 4 * bounds[-1]).astype(np.int64)),
                                                   pa.py_buffer(ids)]).cast(pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return with_text(documents, "text", "doc_id").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def fill_combinations(window: int, spread: int = 24) -> np.ndarray:
    """Pairs and triples of lengths that add up to ``window``; a pair has 0 as its third length.

    Triples are taken on a grid of ``spread`` shortest lengths, which keeps their number linear in the window.
    """
    half = np.arange(1, window // 2 + 1)
    pairs = np.stack((window - half, half, np.zeros_like(half)), axis=1)
    short = np.unique(np.linspace(1, max(window // 3, 1), spread).astype(np.int64))
    triples = [(window - a - b, b, a) for a in short.tolist() for b in range(a, (window - a) // 2 + 1) if window - a - b >= b]
    return np.concatenate((pairs, np.array(triples, dtype=np.int64).reshape(-1, 3)))


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray, sweeps: int = 200) -> np.ndarray:
    """Non-negative least squares: repeats of each combination that best explain the histogram.

    Projected gradient with momentum on the sparse system; ``histogram[k]`` counts the pieces of length k.
    """
    target = histogram.astype(np.float64)
    target[0] = 0
    used = combinations > 0

    def lengths_of(x: np.ndarray) -> np.ndarray:
        out = np.bincount(combinations[used], weights=np.repeat(x[:, None], 3, axis=1)[used], minlength=len(target))
        return out[:len(target)]

    per_length = np.bincount(combinations[used], minlength=len(target))
    step = 1.0 / max(3.0 * per_length.max(), 1.0)
    x = y = np.zeros(len(combinations))
    momentum = 1.0
    for _ in range(sweeps):
        rest = lengths_of(y) - target
        rest[0] = 0
        new = np.maximum(y - step * rest[combinations].sum(axis=1), 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        x, y, momentum = new, new + (momentum - 1) / after * (new - x), after
    return x


def plan_windows(histogram: np.ndarray, window: int) -> list[tuple[int, list[int]]]:
    """How to pack the counted piece lengths: (repeats, lengths side by side) for each kind of window."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[int, list[int]]] = []

    def take(times: int, lengths: list[int]) -> None:
        if times > 0:
            plan.append((times, lengths))
            for k in lengths:
                left[k] -= times

    take(int(left[window]), [window])
    combinations = fill_combinations(window)
    repeats = solve_repeats(combinations, left)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 0.5:
            break
        lengths = [n for n in combinations[k].tolist() if n]
        need = {n: lengths.count(n) for n in lengths}
        take(min(round(repeats[k]), *(int(left[n]) // c for n, c in need.items())), lengths)
    while left.any():  # the longest piece, then always the longest that still fits
        lengths, room, rest = [], window, left.copy()
        while room and (fits := np.flatnonzero(rest[:room + 1])).size:
            longest = int(fits[-1])
            lengths.append(longest)
            rest[longest] -= 1
            room -= longest
        need = {n: lengths.count(n) for n in lengths}
        take(min(int(left[n]) // c for n, c in need.items()), lengths)
    return plan


def pack_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``window`` tokens; other columns of the pieces ride along.

    ``pieces`` is read several times and should be stored.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length").count().collect()  # one row per length, at most the window
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    slots, first_sequence = [], 0
    seen = np.zeros(window + 1, dtype=np.int64)
    for times, lengths in plan_windows(histogram, window):
        offset = 0
        for n in lengths:
            slots.append((n, int(seen[n]), first_sequence, offset))
            seen[n] += times
            offset += n
        first_sequence += times
    # a slot takes the pieces of its length from its first rank up to the next slot's
    by_length: dict[int, list[tuple[int, int, int]]] = {}
    for n, rank, sequence, offset in slots:
        by_length.setdefault(n, []).append((rank, sequence, offset))
    table = spark.createDataFrame(
        [(n, rank, end, sequence, offset) for n, own in by_length.items()
         for (rank, sequence, offset), end in zip(own, [*(x[0] for x in own[1:]), int(seen[n])])],
        "length long, first_rank long, end_rank long, first_sequence long, offset long")
    ranked = numbered(pieces, ["length"], ["doc_id", "start"], "rank")
    fits = (ranked["rank"] >= table["first_rank"]) & (ranked["rank"] < table["end_rank"])
    return (ranked.join(F.broadcast(table), (ranked["length"] == table["length"]) & fits)
            .select(*(ranked[c] for c in pieces.columns),
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))
