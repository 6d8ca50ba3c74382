"""Arrow batches of bounded size for functions that work on whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2 << 20


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark send at most so many rows at once to Python, so that long texts fit in memory."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")) > rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``size`` bytes of text; one longer text is its own slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield batch.slice(start, end - start)


def with_text(documents: DataFrame, text: str, *keep: str) -> DataFrame:
    """The named columns with the text as string, ready to be sent to Python."""
    return documents.select(*keep, documents[text].cast("string").alias(text))
