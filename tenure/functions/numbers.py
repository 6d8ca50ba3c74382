"""Number recognition for landing text.

Text fields are validated with anchored regular expressions before casting,
so a malformed field becomes a rejected record instead of a failed job (ANSI
casts raise) or a silently accepted ``NaN``/``Infinity``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the end of the text; $ would also match before a final line break.
# Optional sign, digits with optional fraction or a bare fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Plain decimal without exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Unsigned decimal: digits with an optional fraction, or a fraction alone.
UNSIGNED_DECIMAL_PATTERN = r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
# Optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def to_double_if(col: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """The text as double when all of it matches ``pattern`` and the value is finite, else null."""
    value = col.try_cast("double")
    return F.when(col.rlike(pattern) & (F.abs(value) < float("inf")), value)


def is_number(col: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """True when the text is a finite number under ``pattern`` (null-safe: false)."""
    return to_double_if(col, pattern).isNotNull()
