"""Small reports over scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prediction_report(scored: DataFrame, columns: Sequence[str | Column], order_by: Sequence[str],
                      n: int = 12, digits: int = 2, rounded: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, projected, with ``rounded`` columns rounded.

    ``order_by`` must end in a key so the order is total and the report is
    repeatable; rounding is half up.  The sort keeps only ``n`` rows per task
    before merging (a top-k, not a full sort).
    """
    top = scored.orderBy(*order_by).limit(n)
    out = []
    for c in columns:
        name = c if isinstance(c, str) else None
        out.append(F.round(c, digits).alias(c) if name in rounded else c)
    return top.select(*out)
