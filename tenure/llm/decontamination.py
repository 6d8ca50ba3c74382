"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of ten words (a shorter item is one window).  A document can only
hold a window if it holds the window's rarest word, at the same distance from the window's start, with
room for the rest.  So the words of all windows are counted over the documents, each window is filed
under its rarest word, documents' words are joined with these alone, and the window is then compared
word by word in place.

Words are runs of digits, letters and all characters beyond ASCII, with A-Z lowered.
Rows: null texts have no words; items without words, and null item ids, match nothing; items with the
same passage all count; repeated documents are reported each; empty tables give rows without hits, or
none; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

WINDOW_WORDS = 10
#: Windows are broadcast in blocks of at most about this size.
BLOCK_BYTES = 16 << 20
#: A benchmark with up to so many distinct words has them broadcast.
BROADCAST_WORDS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text; null for a null text."""
    value = text.cast("string")
    # lower() also changes letters beyond ASCII, so it serves texts without them
    lowered = F.when(F.octet_length(value) == F.length(value), F.lower(value)).otherwise(
        F.translate(value, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (array ``window``) with the ids of the items that hold them (array ``items``)."""
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", words_of(F.col("text")).alias("words"))
    places = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return (items.where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(places, lambda i: F.slice("words", i, size))).alias("window"))
            .groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def file_by_rarest(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each window's rarest word over the documents (``token``) and its place in the window (``at``, from 0)."""
    vocabulary = windows.select(F.explode("window").alias("token")).distinct().checkpoint()
    spoken = documents.select(F.explode(words_of(F.col("text"))).alias("token"))
    if vocabulary.count() <= BROADCAST_WORDS:  # other words then never leave the scan
        seen = F.broadcast(spoken.join(F.broadcast(vocabulary), "token", "left_semi").groupBy("token").count())
    else:
        seen = spoken.groupBy("token").count().join(vocabulary, "token", "left_semi")
    placed = windows.select("window", "items", F.posexplode("window").alias("at", "token"))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token", "at"))
    return (placed.join(seen, "token", "left").groupBy("window").agg(rarest.alias("r"), F.first("items").alias("items"))
            .where(F.col("r.n") > 0)  # a word that no document holds rules its windows out
            .select("window", "items", F.col("r.token").alias("token"), F.col("r.at").alias("at")))


def find_windows(documents: DataFrame, filed: DataFrame) -> DataFrame:
    """Occurrences of windows: the documents' other columns, ``start`` (from 1), ``length`` and ``items``."""
    size = filed.agg(F.sum(F.length(F.concat_ws(" ", "window")) + 32 * F.size("window")
                           + 16 * F.size("items"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    keys = [c for c in documents.columns if c != "text"]
    placed = documents.select(*keys, words_of(F.col("text")).alias("__words")).select(
        *keys, "__words", F.posexplode("__words").alias("__place", "token"))
    start = F.col("__place") - F.col("at") + 1

    def matched(block: int) -> DataFrame:
        own = filed.where(F.pmod(F.xxhash64("token"), F.lit(blocks)) == block)
        fits = (start >= 1) & (start + F.size("window") - 1 <= F.size("__words"))
        same = F.slice("__words", F.greatest(start, F.lit(1)), F.size("window")) == F.col("window")
        return placed.join(F.broadcast(own), "token").where(fits).where(same).select(
            *keys, start.alias("start"), F.size("window").alias("length"), "items")

    return reduce(DataFrame.unionAll, map(matched, range(blocks)))


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For every document: doc_id, n_words, n_hit (words inside a window) and ``items`` (sorted item ids as text)."""
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    filed = file_by_rarest(benchmark_windows(benchmark, size), texts).checkpoint()
    spans = F.transform(F.collect_set(F.struct("start", "length")),
                        lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    hits = (find_windows(keyed.select("key", "text"), filed).groupBy("key")
            .agg(F.size(F.array_distinct(F.flatten(spans))).cast("long").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    counted = keyed.select("key", "doc_id", F.coalesce(F.size(words_of(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(hits, "key", "left").select(
        "doc_id", F.greatest("n_words", F.lit(0)).alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def keep_clean(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("string").alias("text"))
    filed = file_by_rarest(benchmark_windows(benchmark, size), texts).checkpoint()
    found = find_windows(texts, filed).select("key").distinct()
    return documents.join(found, F.xxhash64(documents["doc_id"], documents["text"]) == found["key"], "left_anti")
