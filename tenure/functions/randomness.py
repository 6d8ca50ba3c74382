"""Repeatable randomness keyed by a row's own key.

``randomSplit`` and ``rand`` depend on how rows are partitioned, so a rerun
on a different cluster gives a different split.  A keyed uniform depends only
on ``(seed, key)``: the first eight hex digits of ``md5("<seed>:<key>")`` as an
unsigned 32-bit integer h, mapped to ``(h + 0.5) / 2**32`` in (0, 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2 ** 32)


def keyed_uniform(key: Column, seed) -> Column:
    """Uniform (0, 1) value that depends only on ``seed`` and ``key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_32)


def keyed_normal(key: Column, seed, stream: int) -> Column:
    """Standard normal draw by Box-Muller over two keyed uniforms.

    ``stream`` selects an independent sequence for the same key (one per noise
    column); the two uniforms use distinct seeds derived from it.
    """
    u1 = keyed_uniform(key, f"{seed}:{stream}:radius")
    u2 = keyed_uniform(key, f"{seed}:{stream}:angle")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
