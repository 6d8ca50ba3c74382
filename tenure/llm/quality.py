"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a column expression over the text alone, and every rule a bound on a measure.  The
rules become one boolean expression, so documents are judged where they are read, without a shuffle.

Words are runs of characters other than space and the control characters from tab to carriage return.
Rows: a null or empty text has measures of 0 and fails the length rule; repeated rows are judged each;
an empty table gives an empty result; all columns of the input are kept, but for one named ``quality``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

SPACES = r"[\x20\x09-\x0D]"
#: Words in a window that may repeat; a power of two.
REPEAT_WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in a is that it for was on are with as be at this have from by not but or an they which "
    "der die das und ist nicht ein eine zu den von mit auf für im sich des dem auch als es an er so dass "
    "le la les de et à un une des en du que est pour dans qui sur pas au avec ce il elle par "
    "el los las y del se lo por con una su para como más pero sus al o este").split()


class Rule(NamedTuple):
    """Reject a document whose measure lies outside ``least`` to ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=20),
    Rule("mean_word_chars", least=2, most=25),
    Rule("symbol_ratio", most=0.10),
    Rule("stop_word_ratio", least=0.02),
    Rule("dup_line_ratio", most=0.50),
    Rule("repeat_word_ratio", most=0.30),
)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, size: int) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the text.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window are sorted: neighbours with
    equal hashes mark the repeated places, and each place covers the words up to the next one at most.
    """

    def windows(hashes: Column, span: int) -> Column:
        """Hashes of windows of ``size`` words, from those of ``span`` words: two neighbours make one twice as long."""
        if span == size:
            return hashes
        count = F.size(hashes) - span
        both = F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, span + 1, count), lambda a, b: F.xxhash64(a, b))
        return _named(both, lambda wider: windows(wider, 2 * span))

    def covered(ordered: Column) -> Column:
        repeated = F.array_sort(F.transform(
            F.filter(ordered, lambda x, k: (x["h"] == F.get(ordered, k + 1)["h"]) | (x["h"] == F.get(ordered, k - 1)["h"])),
            lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        return F.aggregate(repeated, start, lambda done, i: F.struct(
            (done["n"] + F.least(i - done["last"], F.lit(size))).alias("n"), i.alias("last")), lambda done: done["n"])

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _named(ordered, covered)).otherwise(0)

    return F.when(F.size(words) > size, _named(windows(words, 1), count)).otherwise(0)


def _measures(text: Column) -> Column:
    """All measures of a text as one struct: counts as long, ratios as double."""

    def counts(value: Column, cut: Column, words: Column, lines: Column) -> Column:
        long = {
            "n_words": F.size(words),
            "word_chars": F.length(value) - (F.size(cut) - 1),
            "n_symbols": F.size(F.split(value, "[#*$%&|<>]")) - 1,
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words, REPEAT_WINDOW),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        }
        return F.struct(*(v.cast("long").alias(k) for k, v in long.items()))

    def ratios(n: Column) -> Column:
        share = lambda part, whole: F.coalesce(F.try_divide(n[part].cast("double"), n[whole]), F.lit(0.0))
        kept = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words")
        return F.struct(
            *(n[c].alias(c) for c in kept),
            share("word_chars", "n_words").alias("mean_word_chars"), share("n_symbols", "word_chars").alias("symbol_ratio"),
            share("n_stop_words", "n_words").alias("stop_word_ratio"), share("n_dup_lines", "n_lines").alias("dup_line_ratio"),
            share("n_repeat_words", "n_words").alias("repeat_word_ratio"))

    with_word = lambda x: x.rlike(r"[^\x20\x09-\x0D]")
    return _named(_named(F.coalesce(text.cast("string"), F.lit("")), lambda value: _named(
        F.split(value, SPACES), lambda cut: _named(F.array_remove(cut, ""), lambda words: _named(
            F.filter(F.split(value, "\n"), with_word), lambda lines: counts(value, cut, words, lines))))), ratios)


def compile_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression over the struct of measures that is true if every rule holds."""
    bounds = [measures[r.measure] >= r.least for r in rules if r.least is not None]
    bounds += [measures[r.measure] <= r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def verdict(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of all measures of the text and ``kept``: whether they keep every rule.

    It is one expression that binds each intermediate value to a name, so that no optimiser rule
    that moves or merges projections and filters can make Spark compute a value twice.
    """
    return _named(_measures(text), lambda m: m.withField("kept", compile_rules(m, rules)))


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``quality``, the struct of measures and verdict of each text."""
    return documents.withColumn("quality", verdict(F.col("text"), rules))


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that keep every rule."""
    return documents.where(verdict(F.col("text"), rules)["kept"])
