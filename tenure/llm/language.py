"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (1 to 3 letters, lower-cased, words padded with a
space) of a language by rank.  A document's own most frequent n-grams are compared with each profile:
the distance is the sum of how far every n-gram is out of place, and n-grams missing from a profile
count as the largest displacement.  The nearest profile wins; a tie goes to the first in order.

Rows: a null text, or one without a letter, is ``und`` with score 0; rows without a language teach
nothing; repeated rows are scored each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tenure.llm.batches import bound_batches, text_slices, with_text
from tenure.llm.words import text_buffer

UNKNOWN = "und"
PROFILE_SIZE = 300
_SPACE, _BITS = 32, np.uint64(21)


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, and a space for everything else."""
    table = np.full(0x110000, _SPACE, dtype=np.uint64)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(low) if len(low := c.lower()) == 1 else code
    return table


def text_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the distinct n-grams in ascending order, and their counts."""
    data, offsets = text_buffer(texts)
    heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    # every text ends with a space, which also pads the next one
    line = np.concatenate(([np.uint64(_SPACE)], np.insert(_letters()[points], heads[1:], _SPACE)))
    keep = np.ones(len(line), dtype=bool)
    keep[1:] = (line[1:] != _SPACE) | (line[:-1] != _SPACE)
    last = np.cumsum(keep)[np.concatenate(([0], heads[1:] + np.arange(1, len(heads))))] - 1
    line = line[keep]
    pairs = (line[:-1] << _BITS) | line[1:]
    triples = (pairs[:-1] << _BITS) | line[2:]
    for start, end in zip(last[:-1].tolist(), last[1:].tolist()):
        if end - start < 2:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)
            continue
        grams = np.concatenate((line[start + 1:end], pairs[start:end], triples[start:end - 1]))
        grams.sort()
        first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        yield grams[first], np.diff(np.append(first, len(grams)))


@dataclass
class Profiles:
    """Ranks of n-grams in each language: ``ranks[i, k]`` is the place of ``grams[i]`` in ``languages[k]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The nearest language and a score from 0 (nothing in common) to 1 (the same ranks)."""
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], 2 * self.size)
        distance = np.minimum(np.abs(ranks - np.arange(len(own))[:, None]), self.size).sum(axis=0)
        best = int(np.argmin(distance))
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(own))


def learn_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Count the n-grams of every document that has a ``lang``, and keep the ``size`` most frequent of each.

    What reaches the driver is bounded by ``size`` times the number of languages.
    """
    bound_batches(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        held = 0

        def merged() -> Iterator[pa.RecordBatch]:
            for lang, parts in found.items():
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                sums = np.bincount(at, weights=np.concatenate([n for _, n in parts]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(sums.astype(np.int64))],
                    names=["lang", "gram", "n"])

        for part in text_slices(batches, "text", 1 << 20):
            for lang, (grams, counts) in zip(part.column("lang").to_pylist(), text_grams(part.column("text"))):
                found.setdefault(lang, []).append((grams, counts))
                held += len(grams)
            if held > 4_000_000:
                yield from merged()
                found, held = {}, 0
        yield from merged()

    taught = with_text(documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()), "text", "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (taught.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).collect())
    languages = sorted({r["lang"] for r in rows})
    grams = np.unique(np.array([r["gram"] for r in rows], dtype=np.uint64))
    ranks = np.full((len(grams), len(languages)), 2 * size, dtype=np.int64)
    for r in rows:
        ranks[np.searchsorted(grams, np.uint64(r["gram"])), languages.index(r["lang"])] = r["rank"]
    return Profiles(languages, grams, ranks, size)


def identify(documents: DataFrame, profiles: Profiles, *keep: str) -> DataFrame:
    """Return the named columns with lang_pred and score for every document's whole text."""
    bound_batches(documents.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "__text", 1 << 20):
            found = [profiles.nearest(*grams) for grams in text_grams(part.column("__text"))]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=[*keep, "lang_pred", "score"])

    rows = documents.select(*keep, F.col("text").cast("string").alias("__text"))
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(predict, f"{kinds}, lang_pred string, score double")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def keep_identified(documents: DataFrame, profiles: Profiles, least_score: float = 0.2) -> DataFrame:
    """The documents whose text has letters and is no further from the nearest profile than ``least_score`` allows."""
    bound_batches(documents.sparkSession)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 20):
            found = [profiles.nearest(*grams) for grams in text_grams(part.column("text"))]
            yield part.filter(pa.array([lang != UNKNOWN and score >= least_score for lang, score in found], pa.bool_()))

    return documents.mapInArrow(filtered, documents.schema)
