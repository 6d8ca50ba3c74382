"""String helpers: JVM-compatible string hashing and field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2 ** 31
_TWO_32 = 2 ** 32


def java_string_hash(col: Column) -> Column:
    """The 32-bit string hash ``h = 31*h + unit`` over UTF-16 code units, signed.

    The code units are the four-hex-digit groups of the UTF-16BE encoding; the
    fold runs modulo 2**32 in a long and is then read as a signed int.  Spark's
    own ``hash`` is Murmur3 and is a different function.
    """
    units = F.regexp_extract_all(F.hex(F.encode(col, "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0)
    unsigned = F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda acc, unit: (acc * 31 + F.conv(unit, 16, 10).cast("bigint")) % _TWO_32)
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def split_keep_empty(col: Column, sep: str = ",") -> Column:
    """Split on a literal separator keeping every empty field (trailing ones too)."""
    return F.split(col, _regex_quote(sep), -1)


def split_drop_trailing(col: Column, sep: str = ",") -> Column:
    """Split like the JVM's ``String.split``: trailing empty fields are dropped.

    An input that is empty, or only separators, gives a single empty field for
    the empty string and no fields for separators alone.
    """
    quoted = _regex_quote(sep)
    stripped = F.regexp_replace(col, f"({quoted})+$", "")
    parts = F.split(stripped, quoted, -1)
    only_separators = (F.length(col) > 0) & (F.length(stripped) == 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(parts)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)
