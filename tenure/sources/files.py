"""Reading landing files and other file formats directly.

:func:`read_landing_files` turns a folder of text files into the line table
the parsers take (``line_id, file_name, line_no, line``).  Line numbers are
computed without grouping a file into one task: every input split (file
block) is read in order by one task, so a line's number is the count of
lines in earlier blocks of its file plus its position in its own block.
Per-block counts form a small table (one row per block), and the row tags
are written to the checkpoint folder first so they are stable on re-reads.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.session import work_path

def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of every file under ``path`` as ``value`` (split on newline only).

    A carriage return before the newline stays part of the line.
    """
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing text files under ``root`` as ``line_id, file_name, line_no, line``.

    ``file_name`` is the path below ``root`` (so its first folder names the
    layout), ``line_no`` counts from 1 within each file and ``line_id`` numbers
    all lines in file-name and line order.
    """
    tagged = (read_lines(spark, root)
              .select(F.col("value").alias("line"),
                      F.col("_metadata.file_path").alias("_path"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_tag")))
    staged_path = work_path(spark, "landing-lines")
    tagged.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    blocks = staged.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_tag").alias("_first"))
    earlier_blocks = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier_files = Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("_path").agg(F.sum("_n").alias("_file_n"))
    files = files.select("_path", F.coalesce(F.sum("_file_n").over(earlier_files), F.lit(0))
                         .alias("_file_offset"))
    blocks = (blocks.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0))
                            .alias("_block_offset"))
              .join(files, "_path"))
    marker = urlparse(root).path.rstrip("/") + "/"
    relative = F.substring_index(F.col("_path"), marker, -1)
    line_no = F.col("_block_offset") + (F.col("_tag") - F.col("_first")) + 1
    return (staged.join(blocks, ["_path", "_block"])
            .select((F.col("_file_offset") + line_no).cast("bigint").alias("line_id"),
                    relative.alias("file_name"), line_no.cast("bigint").alias("line_no"), "line"))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Delimited text without quoting, typed by an explicit schema; malformed rows fail the read."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "")
            .option("dateFormat", date_format).option("mode", "FAILFAST").csv(path))


def read_with_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV files whose first line is a header, typed by an explicit schema."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_libsvm(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Sparse labelled vectors (``label index:value ...``) as ``label, features``."""
    return spark.read.format("libsvm").option("numFeatures", n_features).load(path)


def load_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The line table from a Parquet table (``fmt='parquet'``) or a landing text folder (``'text'``)."""
    if fmt == "text":
        return read_landing_files(spark, path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unknown line source format: {fmt}")
