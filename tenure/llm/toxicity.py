"""Toxicity classifier that is regularised by counterfactual sentences.

A logistic model over the presence of words and word beginnings.  For each training text that names a
group of people, a copy is made in which every such term is replaced by another of its family, and the
fit penalises the squared difference of the two scores.  A group's name alone then moves no score, which
lowers false alarms on neutral mentions.

The fit uses at most ``max_examples`` labelled rows, taken in the order of a hash of their id; every
document is scored whole.  Words with any number of repeats count once.

Rows: a null or empty text gets the score of a text without words; labels that are null, or whose
document is missing, teach nothing; if a document has several labels, the highest counts; with one label
value only, the score is its rate; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenure.llm.batches import bound_batches, text_slices, with_text
from tenure.llm.words import ByteSums, mix, text_buffer, word_spans

#: Families of terms for groups of people; a term may be swapped with the others of its family.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"), ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("black", "white", "asian", "latino"), ("immigrants", "locals"), ("africans", "europeans", "americans"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
PREFIX_BYTES = (4, 5, 6)
FEATURES = 8192
SIGNIFICANCE = 25.0
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word without outer punctuation and of its beginnings (one row per word), and texts' bounds."""
    starts, ends, first = word_spans(data, offsets)
    ends = ends.copy()
    for _ in range(3):
        ends -= (ends - starts > 1) & _PUNCTUATION[data[ends - 1]] if len(data) else 0
    sums = ByteSums(data)
    columns = [sums.hashes(starts, ends)]
    columns += [mix(sums.hashes(starts, np.minimum(starts + n, ends)) + np.uint64(n)) for n in PREFIX_BYTES]
    return np.stack(columns, axis=1), first


def _term_features(term: str) -> np.ndarray:
    data = np.frombuffer(term.encode(), np.uint8)
    return word_features(data, np.array([0, len(data)]))[0][0]


@dataclass
class ToxicityModel:
    """Weights of feature hashes in ascending order; texts are scored by the features present in them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    sieve: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.sieve = np.zeros(1 << 20, dtype=bool)
        self.sieve[self.features & np.uint64((1 << 20) - 1)] = True

    def present(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, feature place) pairs of word features."""
        width = hashes.shape[1]
        flat = hashes.ravel()
        hit = np.flatnonzero(self.sieve[flat & np.uint64((1 << 20) - 1)])
        at = np.searchsorted(self.features, flat[hit])
        good = at < len(self.features)
        good[good] = self.features[at[good]] == flat[hit][good]
        text = np.searchsorted(first, hit[good] // width, side="right") - 1
        pairs = np.unique(text * np.int64(len(self.features) + 1) + at[good])
        return pairs // (len(self.features) + 1), pairs % (len(self.features) + 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, at = self.present(*word_features(*text_buffer(texts)))
        total = self.bias + np.bincount(text, weights=self.weights[at], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def choose_features(examples: DataFrame, size: int, significance: float = SIGNIFICANCE) -> np.ndarray:
    """The features whose presence tells most about the label, as ascending hashes.

    Their chi-squared must reach ``significance``, which rare words of a few toxic texts don't.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, first = word_features(*text_buffer(part.column("text")))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first) * hashes.shape[1])
            order = np.lexsort((hashes.ravel(), text))
            flat, text = hashes.ravel()[order], text[order]
            new = np.ones(len(flat), dtype=bool)
            new[1:] = (flat[1:] != flat[:-1]) | (text[1:] != text[:-1])
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[text[new]]
            keys, at = np.unique(flat[new], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.bincount(at, minlength=len(keys))),
                 pa.array(np.bincount(at, weights=toxic, minlength=len(keys)).astype(np.int64))],
                names=["feature", "n", "n_toxic"])

    totals = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")).first()
    n, t = totals["n"], totals["t"] or 0
    if not n or t in (0, n):
        return np.zeros(0, dtype=np.uint64)
    rate = t / n
    rows = (with_text(examples, "text", "toxic").mapInArrow(count, "feature long, n long, n_toxic long")
            .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
            .withColumn("gain", F.pow(F.col("n_toxic") - F.col("n") * rate, 2) / (F.col("n") * rate * (1 - rate)))
            .where(F.col("gain") >= significance)
            .orderBy(F.desc("gain"), "feature").limit(size).select("feature").collect())
    return np.sort(np.array([r["feature"] for r in rows], dtype=np.int64).view(np.uint64))


def _swapped(hashes: np.ndarray, terms: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Which words are identity terms, and all word features with each such term replaced by the next of its family."""
    new, named = hashes.copy(), np.zeros(len(hashes), dtype=bool)
    for family in terms:
        for term, other in zip(family, [*family[1:], family[0]]):
            here = hashes[:, 0] == _term_features(term)[0]
            if here.any():
                new[here], named[here] = _term_features(other), True
    return named, new


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, pull: float = 5.0,
                 terms: Sequence[Sequence[str]] = IDENTITY_TERMS, features: int = FEATURES) -> ToxicityModel:
    """Fit on documents (doc_id, text) with labels (doc_id, toxic); ``pull`` weighs the counterfactual penalty."""
    bound_batches(documents.sparkSession)
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    model = ToxicityModel(choose_features(examples, features), np.zeros(0), 0.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, first = word_features(*text_buffer(part.column("text")))
            named, swapped = _swapped(hashes, terms)
            texts = np.arange(part.num_rows)
            with_name = np.isin(texts, np.searchsorted(first, np.flatnonzero(named), side="right") - 1)
            own, other = model.present(hashes, first), model.present(swapped, first)
            split = lambda pairs: np.split(pairs[1].astype(np.int32), np.searchsorted(pairs[0], texts[1:]))
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array(split(own), pa.list_(pa.int32())),
                 pa.array([x if name else None for x, name in zip(split(other), with_name)], pa.list_(pa.int32()))],
                names=["toxic", "present", "swapped"])

    encoded = with_text(examples, "text", "toxic").mapInArrow(
        encode, "toxic int, present array<int>, swapped array<int>").toArrow()
    model.weights, model.bias = _fit(encoded, len(model.features), pull)
    return model


def _fit(rows: pa.Table, size: int, pull: float, ridge: float = 3e-5, steps: int = 400) -> tuple[np.ndarray, float]:
    """Minimise log loss + ridge + pull * mean squared change of the logit under swaps, by accelerated gradient."""
    label = rows.column("toxic").to_numpy().astype(np.float64)
    if not len(label):
        return np.zeros(size), -4.0
    rate = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    if not size:
        return np.zeros(0), float(np.log(rate / (1 - rate)))

    def sparse(lists: list) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
                np.fromiter((i for x in lists for i in x), np.int64))

    present = rows.column("present").to_pylist()
    row, at = sparse(present)
    pairs = [(a, b) for a, b in zip(present, rows.column("swapped").to_pylist()) if b is not None]
    row_a, at_a = sparse([sorted(set(a) - set(b)) for a, b in pairs])
    row_b, at_b = sparse([sorted(set(b) - set(a)) for a, b in pairs])
    # features get their own step: the curvature that their frequency and usual company give
    company = np.bincount(row, minlength=len(label))[row] + 1
    curvature = np.bincount(at, weights=company, minlength=size) / 4 / len(label) + ridge
    if pairs:
        change = np.bincount(row_a, minlength=len(pairs)) + np.bincount(row_b, minlength=len(pairs))
        for r, i in ((row_a, at_a), (row_b, at_b)):
            curvature += 2 * pull * np.bincount(i, weights=change[r], minlength=size) / len(pairs)
    bias_curvature = (np.bincount(row, minlength=len(label)) + 1).mean() / 4
    w = v = np.zeros(size)
    b = c = float(np.log(rate / (1 - rate)))
    momentum = 1.0
    for _ in range(steps):
        logit = c + np.bincount(row, weights=v[at], minlength=len(label))
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - label) / len(label)
        slope = np.bincount(at, weights=error[row], minlength=size) + ridge * v
        if pairs:
            change = (np.bincount(row_b, weights=v[at_b], minlength=len(pairs))
                      - np.bincount(row_a, weights=v[at_a], minlength=len(pairs))) * 2 * pull / len(pairs)
            slope += (np.bincount(at_b, weights=change[row_b], minlength=size)
                      - np.bincount(at_a, weights=change[row_a], minlength=size))
        new_w, new_b = v - slope / curvature, c - error.sum() / bias_curvature
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pace = (momentum - 1) / after
        v, c = new_w + pace * (new_w - w), new_b + pace * (new_b - b)
        w, b, momentum = new_w, new_b, after
    return w, float(b)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and score (0 to 1) of every document's whole text."""
    bound_batches(documents.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))],
                                             names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return with_text(documents, "text", "doc_id").mapInArrow(score, f"doc_id {kind}, score double")
