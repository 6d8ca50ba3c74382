"""Column expressions shared by the operators.

All helpers build JVM-side Spark expressions, so they stay inside whole-stage
code generation (higher-order functions are interpreted, but still JVM-side).
"""

from tenure.functions.numbers import (
    DECIMAL_PATTERN, INTEGER_PATTERN, NUMBER_PATTERN, UNSIGNED_DECIMAL_PATTERN,
    is_number, to_double_if,
)
from tenure.functions.randomness import keyed_normal, keyed_uniform
from tenure.functions.strings import java_string_hash, split_keep_empty, split_drop_trailing

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "NUMBER_PATTERN", "UNSIGNED_DECIMAL_PATTERN",
    "is_number", "to_double_if", "keyed_normal", "keyed_uniform",
     "java_string_hash", "split_keep_empty",
    "split_drop_trailing",
]
