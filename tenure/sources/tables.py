"""Loading the Parquet tables a job works on, and registering views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Parquet scans get column pruning and filter pushdown from Catalyst, so
    callers select and filter on the returned frame rather than pre-reading.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def query_view(df: DataFrame, view_name: str, sql: str | None = None) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` (default: select all)."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql or f"SELECT * FROM `{view_name}`")
