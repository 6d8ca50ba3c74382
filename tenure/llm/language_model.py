"""Interpolated modified Kneser-Ney language model of any order, kept as memory-mapped sorted arrays.

Spark counts words and runs of ``order`` neighbouring words in whole texts; tasks merge the counts of a part of all
runs each and write them as sorted arrays to a folder that all workers mount.  Shorter runs follow from the longer
ones, order by order.  Workers map the files and look up the distinct runs of their texts in order, so a file is
read front to back and only where it is needed.

P(w | v) = max(a(v w) - D, 0) / a(v) + g(v) P(w | v without its first word), with a discount D of each order for counts
of 1, 2 and 3 or more.  a(v w) is the count for the longest runs and for those at the start of a text, else the
number of distinct words before the run; a(v) is its sum over all w.  Single words end in a uniform share for
unseen ones.

A word's number is the place of its hash among all training words.  Runs are counted by these numbers and stored by
48 bits of a hash, which within a part tell them apart.  A run of words that goes on in one way only, once, needs no
entry of its own as a context: it is known from its count as a run.

Words are runs of characters other than white space, with A-Z lowered, and each text has an end token.
Rows: a null or empty text is an end token alone; repeated rows count and are scored each; without training
texts all tokens are unseen; an empty table gives an empty result; other columns are ignored.  A model holds
up to 2**32 - 3 distinct words and says so if there are more.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tenure.llm.batches import bound_batches, text_slices, with_text
from tenure.llm.words import hash_words, mix
from tenure.session import work_path

#: Text bytes whose counts make up one part of the model, about.
PART_BYTES = 16 << 20
ORDER = 3
_END = np.uint64(0x5D1F3E7A9B24C680)
_ID_BITS = np.uint64(32)
_FLUSH = 3_000_000
#: Files that a worker keeps mapped; a process may have some 65,000 mappings.
_MAPPED_FILES = 8192
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end included, and the texts' first tokens with a final bound."""
    words, first = hash_words(texts)
    return np.insert(words, first[1:], _END), first + np.arange(len(first))


def _heads(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours starts."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = _heads(keys)
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def _sum_by_run(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge equal runs of words (one per row) and sort them by their columns."""
    key = runs[:, 0].astype(np.uint64)
    for k in range(1, runs.shape[1]):
        if k > 1:
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        key = (key << _ID_BITS) | runs[:, k]
    order = np.argsort(key, kind="stable")
    heads = _heads(key[order])
    return runs[order[heads]], np.add.reduceat(counts[order], heads, dtype=counts.dtype) if len(heads) else counts


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an integer array, most alike side by side, after their number."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type, columns: int = 1) -> np.ndarray:
    """The array of ``_pack``; one with several columns has a row for each value."""
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    size = np.dtype(kind).itemsize * columns
    values = np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(size, -1).T).view(kind)
    return values if columns > 1 else values.ravel()


def _blobs(parts: np.ndarray, keys: np.ndarray, counts: np.ndarray, length: int = 1) -> pa.RecordBatch:
    """One row per part with its keys, which are runs of ``length`` words, and counts."""
    order = np.argsort(parts, kind="stable")
    parts, keys, counts = parts[order], keys[order], counts[order]
    heads = _heads(parts)
    ends = np.append(heads[1:], len(parts))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(heads), length)), pa.array(parts[heads].astype(np.int64)),
         pa.array([_pack(keys[s:e]) for s, e in zip(heads, ends[:len(heads)])], pa.binary()),
         pa.array([_pack(counts[s:e]) for s, e in zip(heads, ends[:len(heads)])], pa.binary())],
        names=["length", "part", "keys", "counts"])


def _gathered(batches: Iterator[pa.RecordBatch], length: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The merged keys and counts of each part; rows come sorted by part."""
    part, keys, counts = None, [], []
    merge = _sum_by_key if length == 1 else _sum_by_run
    for batch in batches:
        for p, k, c in zip(*(batch.column(name) for name in ("part", "keys", "counts"))):
            if p.as_py() != part:
                if keys:
                    yield part, *merge(np.concatenate(keys), np.concatenate(counts))
                part, keys, counts = p.as_py(), [], []
            keys.append(_unpack(k.as_py(), np.uint64 if length == 1 else np.uint32, length))
            counts.append(_unpack(c.as_py(), np.uint64 if length == 1 else np.uint32))
    if keys:
        yield part, *merge(np.concatenate(keys), np.concatenate(counts))


def _write(folder: str, name: str, values: np.ndarray) -> str:
    """Save an array under a name of its own, so that a repeated task never touches the first one's file."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}.npy"
    np.save(path, values)
    return path


@lru_cache(_MAPPED_FILES)
def _mapped(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def _write_table(folder: str, name: str, hashes: np.ndarray, values: np.ndarray) -> str:
    """Save rows of counts by hash.  The first count of a row is its largest; rows below 255 take a byte a count."""
    order = np.argsort(hashes)
    hashes, values = hashes[order], values[order]
    large = np.flatnonzero(values[:, 0] >= 255)
    sections = [np.array([len(hashes), len(large)], np.int64), (hashes >> _ID_BITS).astype(np.uint32), large.astype(np.uint32),
                values[large].astype(np.uint32), (hashes >> np.uint64(16)).astype(np.uint16), np.minimum(values, 255).astype(np.uint8)]
    return _write(folder, name, np.concatenate([x.ravel().view(np.uint8) for x in sections]))


@lru_cache(_MAPPED_FILES)
def _table(path: str, columns: int) -> tuple[np.ndarray, ...]:
    """The sections of a table: upper 32 bits, places and counts of large rows, next 16 bits, and small counts."""
    data = _mapped(path)
    n, m = data[:16].view(np.int64).tolist()
    ends = 16 + np.cumsum([0, 4 * n, 4 * m, 4 * m * columns, 2 * n, n * columns])
    kinds = (np.uint32, np.uint32, np.uint32, np.uint16, np.uint8)
    high, places, large, low, small = (data[s:e].view(kind) for s, e, kind in zip(ends[:-1], ends[1:], kinds))
    return high, places, large.reshape(m, columns), low, small.reshape(n, columns)


def _find(path: str, hashes: np.ndarray, columns: int) -> np.ndarray:
    """Counts by ascending hash; those of an unknown hash are 0."""
    high, places, large, low, small = _table(path, columns)
    upper, lower = (hashes >> _ID_BITS).astype(np.uint32), (hashes >> np.uint64(16)).astype(np.uint16)
    at, out = np.searchsorted(high, upper), np.zeros((len(hashes), columns), np.int64)
    left = np.arange(len(hashes))
    while len(left := left[at[left] < len(high)]) and len(left := left[high[at[left]] == upper[left]]):
        fits = low[at[left]] == lower[left]
        out[left[fits]] = small[at[left[fits]]]
        left = left[~fits]
        at[left] += 1
    big = np.flatnonzero(out[:, 0] == 255)
    out[big] = large[np.searchsorted(places, at[big])]
    return out


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from how many keys have counts 1 to 4."""
    n1, n2, n3, n4 = (float(x) for x in n)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    found = [k - (k + 1) * y * b / a if a else y * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0, *(min(max(d, 0.05), k) for k, d in zip((1, 2, 3), found))])


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _context_hash(runs: np.ndarray, words: int) -> np.ndarray:
    """Hash of the first ``words`` columns, which are the words before the last one, nearest first."""
    out = np.zeros(len(runs), np.uint64)
    for k in range(words):
        out = mix(out + runs[:, k] + np.uint64(1))
    return out


def _run_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context ^ mix(word + np.uint64(1 << 40)))


@dataclass
class LanguageModel:
    """Files of the model and its totals.  Part k of the words starts at number ``offsets[k]``.

    ``runs`` and ``contexts`` have the files of each part by length of the run; ``about`` those of single words.
    """

    folder: str
    order: int
    parts: int
    offsets: np.ndarray
    words: list[tuple[str, str] | None]
    about: list[str | None]
    texts: int
    tokens: int
    frequent: np.ndarray
    runs: dict[int, list[str | None]] = field(default_factory=dict)
    contexts: dict[int, list[str | None]] = field(default_factory=dict)
    discounts: dict[int, np.ndarray] = field(default_factory=dict)
    distinct_pairs: int = 0
    unseen_mass: float = 1.0

    @property
    def size(self) -> int:
        return int(self.offsets[-1])

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of words by ascending hash; an unknown word has a count of 0 and a number of no word."""
        number, count = np.full(len(hashes), self.size + 1, np.uint64), np.zeros(len(hashes), np.int64)
        part = _word_part(hashes, self.parts)
        for k in np.unique(part).tolist():
            if self.words[k] is None:
                continue
            here = slice(*np.searchsorted(part, [k, k + 1]).tolist())
            keys, counts = map(_mapped, self.words[k])
            at = np.minimum(np.searchsorted(keys, hashes[here]), len(keys) - 1)
            known = keys[at] == hashes[here]
            number[here] = np.where(known, self.offsets[k] + at.astype(np.uint64), number[here])
            count[here] = np.where(known, counts[at], 0)
        return number, count

    def run_part(self, nearest: np.ndarray, context: np.ndarray, run: np.ndarray, length: int) -> np.ndarray:
        """A run's part follows the word before its last; those of a frequent one are spread over all parts, but longer
        runs with the same context stay together."""
        spread = run if length == 2 else context
        frequent = np.zeros(len(nearest), bool)
        if len(self.frequent):
            frequent = self.frequent[np.minimum(np.searchsorted(self.frequent, nearest), len(self.frequent) - 1)] == nearest
        return (mix(np.where(frequent, spread, mix(nearest))) % np.uint64(self.parts)).astype(np.int64)

    def hashed(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each run's context, hash of the run, and its part."""
        runs = runs.astype(np.uint64)
        context = _context_hash(runs, runs.shape[1] - 1)
        run = _run_hash(context, runs[:, -1])
        return context, run, self.run_part(runs[:, 0], context, run, runs.shape[1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Bounds of the texts, distinct words' numbers and counts, each token's word, and its place in its text."""
        tokens, first = _tokens(texts)
        distinct, word = np.unique(tokens, return_inverse=True)
        return first, *self.numbers(distinct), word, np.arange(len(word)) - np.repeat(first[:-1], np.diff(first))

    def before(self, number: np.ndarray, place: np.ndarray, at: np.ndarray, back: int) -> np.ndarray:
        """Numbers of the words ``back`` tokens before ``at``; a text's start has the number after the last word's."""
        return np.where(place[at] >= back, number[at - back], np.uint64(self.size))

    def look_up(self, files: list[str | None], hashes: np.ndarray, part: np.ndarray, columns: int) -> np.ndarray:
        """Counts of each hash in the file of its part."""
        distinct, inverse = np.unique(hashes, return_inverse=True)
        owner = np.zeros(len(distinct), np.min_scalar_type(self.parts))  # few bytes sort faster
        owner[inverse] = part
        out = np.zeros((len(distinct), columns), np.int64)
        order = np.argsort(owner, kind="stable")
        for here in np.split(order, _heads(owner[order])[1:]) if len(order) else []:
            if (file := files[owner[here[0]]]) is not None:
                out[here] = _find(file, distinct[here], columns)
        return out[inverse]

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probability by add-one word counts and by this model."""
        first, distinct, count, word, place = self.encode(texts)
        heads, number = first[:-1], distinct[word]
        # what the distinct words stand for as context and as last word of a pair; the last row is the start of a text
        about, named = np.zeros((len(distinct) + 1, 5), dtype=np.int64), np.append(distinct, np.uint64(self.size))
        part = np.searchsorted(self.offsets, named, side="right") - 1
        part[-1] = self.parts
        seen = np.append(count > 0, True)
        for k in np.unique(part[seen]).tolist():
            here = np.flatnonzero((part == k) & seen)
            if self.about[k] is not None:
                offset = self.size if k == self.parts else int(self.offsets[k])
                about[here] = _mapped(self.about[k])[named[here].astype(np.int64) - offset]
        alone = about[:-1, 4]
        share = (np.maximum(alone - self.discounts[1][np.minimum(alone, 3)], 0) / max(self.distinct_pairs, 1)
                 + self.unseen_mass / (self.size + 1))
        chance, context, shorter = share[word], np.zeros(len(word), np.uint64), None
        for length in range(2, self.order + 1):
            at = np.flatnonzero(place >= length - 2)
            context[at] = mix(context[at] + self.before(number, place, at, length - 1) + np.uint64(1))
            run = _run_hash(context[at], number[at])
            part = self.run_part(self.before(number, place, at, 1), context[at], run, length)
            found = self.look_up(self.runs[length], run, part, 1)[:, 0]
            if length == 2:
                follows = about[np.where(place > 0, np.roll(word, 1), len(distinct))]
            else:
                follows = self.look_up(self.contexts[length], context[at], part, 4)
                follows[(follows[:, 0] == 0) & (shorter[at - 1] > 0)] = (1, 1, 0, 0)
            total, discount = follows[:, 0], self.discounts[length]
            weight = np.where(total > 0, follows[:, 1:4] @ discount[1:] / np.maximum(total, 1), 1.0)
            chance[at] = np.maximum(found - discount[np.minimum(found, 3)], 0) / np.maximum(total, 1) + weight * chance[at]
            shorter = np.zeros(len(word), np.int64)
            shorter[at] = found
        base = np.log10((count + 1) / (self.tokens + self.size + 1))
        by_text = lambda values: np.add.reduceat(values, heads) if len(heads) else np.zeros(0)
        return {"n_tokens": np.diff(first), "n_known": by_text((count[word] > 0).astype(np.int64)),
                "base_score": by_text(base[word]), "score": by_text(np.log10(chance))}

    def delete(self) -> None:
        """Remove the model's folder, which ``fit_language_model`` made."""
        shutil.rmtree(self.folder, ignore_errors=True)


def _word_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of hashes, so that the order of the parts is the order of all words."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _frequent(words: list[tuple[str, str] | None], offsets: np.ndarray, texts: int, tokens: int) -> np.ndarray:
    """Numbers of the words, and of the start of a text, that make up more than an eighth of a part's tokens."""
    least = tokens / (8 * len(words))
    found = [np.flatnonzero(_mapped(w[1]) > least).astype(np.uint64) + offset for w, offset in zip(words, offsets) if w]
    return np.concatenate([*found, offsets[-1:] if texts > least else offsets[:0]])


def fit_language_model(documents: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count runs of up to ``order`` words of all documents and store the model in the session's shared work folder."""
    if order < 2:
        raise ValueError(f"the order must be 2 or more, not {order}")
    spark = documents.sparkSession
    bound_batches(spark)
    kept = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")  # the counts of one length are not needed on disk once the next has them
    try:
        return _fit(documents, order)
    finally:
        spark.conf.unset(_CLEANUP) if kept is None else spark.conf.set(_CLEANUP, kept)


def _fit(documents: DataFrame, order: int) -> LanguageModel:
    spark = documents.sparkSession
    totals = documents.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(F.col("text").cast("string"))).alias("b")).first()
    parts = max((totals["b"] or 0) // PART_BYTES, 1)
    place = urlparse(work_path(spark, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"the model is memory-mapped: spark.checkpoint.dir must be a mounted folder, not {place.scheme}://")
    folder = place.path
    os.makedirs(folder)
    texts = with_text(documents, "text")
    row = "length long, part long, keys binary, counts binary"
    by_part = lambda rows: rows.repartition(parts, "part").sortWithinPartitions("part")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for slice_ in text_slices(batches, "text"):
            held.append(np.unique(_tokens(slice_.column("text"))[0], return_counts=True))
            if sum(len(k) for k, _ in held) > _FLUSH:
                held = [_sum_by_key(*map(np.concatenate, zip(*held)))]
        if held:
            keys, counts = _sum_by_key(*map(np.concatenate, zip(*held)))
            yield _blobs(_word_part(keys, parts), keys, counts.astype(np.uint64))

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, counts in _gathered(batches):
            yield pa.RecordBatch.from_pylist([{
                "part": part, "keys": _write(folder, f"words-{part}", keys), "counts": _write(folder, f"counts-{part}", counts),
                "n": len(keys), "total": int(counts.sum())}])

    stored = by_part(texts.mapInArrow(count_words, row)).mapInArrow(
        store_words, "part long, keys string, counts string, n long, total long").collect()  # one row per part
    sizes, words = np.zeros(parts, np.int64), [None] * parts
    for r in stored:
        sizes[r["part"]], words[r["part"]] = r["n"], (r["keys"], r["counts"])
    if sizes.sum() >= 2**32 - 2:
        raise ValueError(f"{sizes.sum()} distinct words; the model holds up to 2**32 - 3")
    offsets, tokens = np.concatenate(([0], np.cumsum(sizes))).astype(np.uint64), sum(r["total"] for r in stored)
    model = LanguageModel(folder, order, parts, offsets, words, [None] * (parts + 1), totals["n"], tokens,
                          _frequent(words, offsets, totals["n"], tokens))

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of ``order`` words, and the shorter ones that begin with the start of a text."""
        waiting: dict[int, list[np.ndarray]] = {}

        def emptied() -> Iterator[pa.RecordBatch]:
            for length, pieces in waiting.items():
                runs = np.concatenate(pieces)
                runs, counts = _sum_by_run(runs, np.ones(len(runs), np.uint32))
                yield _blobs(model.hashed(runs)[2], runs, counts, length)

        for slice_ in text_slices(batches, "text"):
            _, number, _, word, place = model.encode(slice_.column("text"))
            number = number[word]
            for length in range(2, order + 1):
                at = np.flatnonzero(place >= order - 2 if length == order else place == length - 2)
                columns = [*(model.before(number, place, at, back) for back in range(1, length)), number[at]]
                waiting.setdefault(length, []).append(np.stack(columns, axis=1).astype(np.uint32))
            if sum(map(len, waiting[order])) > _FLUSH:
                yield from emptied()
                waiting = {}
        yield from emptied()

    fact = "runs string, contexts string, n array<long>, size long"
    facts_schema = pa.schema([("length", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                              ("runs", pa.string()), ("contexts", pa.string()), ("n", pa.list_(pa.int64())), ("size", pa.int64())])

    def store_runs(length: int):
        def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Write the runs of a part and their contexts, and pass on what they say about shorter runs."""
            shorter: list[pa.RecordBatch] = []

            def own() -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    fits = pc.equal(batch.column("length"), length)
                    shorter.append(batch.filter(pc.invert(fits)))
                    yield batch.filter(fits)

            for part, runs, counts in _gathered(own(), length):
                context, run, _ = model.hashed(runs)
                stored = {"part": part, "runs": _write_table(folder, f"runs-{length}-{part}", run, counts[:, None]),
                          "n": _count_of_counts(counts), "size": len(runs)}
                kinds = np.minimum(counts, 3)
                heads = _heads(context)  # runs come sorted by context
                follows = np.stack([np.add.reduceat(x.astype(np.uint64), heads) for x in (counts, kinds == 1, kinds == 2, kinds == 3)], axis=1)
                if length > 2:
                    more = follows[:, 0] > 1
                    stored["contexts"] = _write_table(folder, f"contexts-{length}-{part}", context[heads][more], follows[more])
                    ends = np.delete(runs, length - 2, axis=1)
                    ends, n = _sum_by_run(ends, np.ones(len(ends), np.uint32))
                    blobs = _blobs(model.hashed(ends)[2], ends, n, length - 1)
                else:
                    last, n = np.unique(runs[:, 1], return_counts=True)
                    keys = np.concatenate(((runs[heads, :1].astype(np.uint64) * np.uint64(5) + np.arange(4, dtype=np.uint64)).ravel(),
                                           last.astype(np.uint64) * np.uint64(5) + np.uint64(4)))
                    owner = np.searchsorted(model.offsets, keys // np.uint64(5), side="right") - 1
                    owner[keys // np.uint64(5) == model.size] = parts
                    n = np.concatenate((follows.ravel(), n.astype(np.uint64)))
                    blobs = _blobs(owner[n > 0], keys[n > 0], n[n > 0])
                yield pa.RecordBatch.from_pylist([stored, *blobs.to_pylist()], schema=facts_schema)
            for batch in shorter:
                yield pa.RecordBatch.from_pylist(batch.to_pylist(), schema=facts_schema)
        return store

    def store_about(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each word: the sum of counts of pairs that it begins, how many of them have a count of 1, 2, and 3 or
        more, and how many pairs it ends."""
        for part, keys, counts in _gathered(batches):
            start = model.size if part == parts else int(model.offsets[part])
            table = np.zeros((1 if part == parts else int(model.offsets[part + 1]) - start, 5), dtype=np.uint64)
            table.ravel()[(keys - np.uint64(5 * start)).astype(np.int64)] = counts
            yield pa.RecordBatch.from_pylist([{"part": part, "path": _write(folder, f"about-{part}", table.astype(np.uint32)),
                                               "n": _count_of_counts(table[:, 4]), "more": int((table[:, 4] > 2).sum())}])

    rows = texts.mapInArrow(count_runs, row)
    for length in range(order, 1, -1):
        facts = by_part(rows).mapInArrow(store_runs(length), f"{row}, {fact}").checkpoint()
        model.runs[length], model.contexts[length], seen, distinct = [None] * parts, [None] * parts, np.zeros(4), 0
        for r in facts.where("length IS NULL").select("part", "runs", "contexts", "n", "size").collect():  # one row per part
            model.runs[length][r["part"]], model.contexts[length][r["part"]] = r["runs"], r["contexts"]
            seen += r["n"]
            distinct += r["size"]
        model.discounts[length], model.distinct_pairs = _discounts(seen), distinct
        rows = facts.where("length IS NOT NULL").select("length", "part", "keys", "counts")
    alone, more = np.zeros(4), 0
    for r in by_part(rows).mapInArrow(store_about, "part long, path string, n array<long>, more long").collect():
        model.about[r["part"]] = r["path"]
        alone += r["n"]
        more += r["more"]
    model.discounts[1] = _discounts(alone)
    if model.distinct_pairs:
        model.unseen_mass = float(model.discounts[1][1:] @ [alone[0], alone[1], more]) / model.distinct_pairs
    return model


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of every whole text."""
    bound_batches(documents.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = model.scores(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.values())], names=["doc_id", *found])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return with_text(documents, "text", "doc_id").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
