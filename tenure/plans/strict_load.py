"""All-or-nothing loading of delimited landing files.

A file is loaded only if every record in it is valid; one malformed record or empty field refuses the whole file.
Records are typed by column expressions and counted per file with a partial aggregation, so a file may be of any size.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.functions.numbers import INTEGER_PATTERN, to_double_if
from tenure.functions.strings import split_keep_empty
from tenure.session import work_path
from tenure.sources import landing as L
from tenure.sources.tables import read_table


class Layout(NamedTuple):
    """Names and types of a folder's fields.

    Files with a ``header`` may repeat it, hold empty lines, end lines with a carriage return and put spaces around
    values that are not text.
    """

    fields: list[tuple[str, str]]
    header: str | None = None


_FEATURES = [(f"f{i}", "double") for i in range(1, 9)]
LAYOUTS = {
    "feed": Layout([("customer", "string"), ("txn_id", "bigint"), ("date", "date"), ("amount", "double")], L.FEED_HEADER),
    "aft": Layout([("label", "double"), *_FEATURES, ("censor", "double")]),
    "opening": Layout([("code", "string"), *_FEATURES, ("label", "double"), ("flag", "double")]),
    "points": Layout([("x1", "double"), ("x2", "double"), ("class", "string")]),
    "iris": Layout([("x1", "double"), ("x2", "double"), ("x3", "double"), ("x4", "double"), ("class", "string")]),
}


def typed_value(text: Column, kind: str) -> Column:
    """The text as string, bigint, date (yyyy-MM-dd) or finite double; null if it is not one."""
    if kind == "bigint":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if kind == "date":
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    return to_double_if(text) if kind == "double" else text


def strict_records(lines: DataFrame, folder: str, layout: Layout) -> DataFrame:
    """Line columns, typed fields, ``is_record`` and ``is_valid`` of every line of a folder; a null line is an empty one."""
    text, is_record = F.coalesce("line", F.lit("")), F.lit(True)
    if layout.header is not None:
        text = F.regexp_replace(text, r"\r\z", "")
        is_record = ~F.col("_text").isin("", layout.header)
    split = L.folder_lines(lines, folder).withColumn("_text", text).withColumn("_f", split_keep_empty(F.col("_text"), ","))
    fields = []
    for k, (name, kind) in enumerate(layout.fields):
        field = F.get("_f", F.lit(k))
        fields.append(typed_value(F.trim(field) if layout.header is not None and kind != "string" else field, kind).alias(name))
    typed = split.select(*L.LINE_COLUMNS, is_record.alias("is_record"), F.size("_f").alias("_n"), *fields)
    filled = [F.col(name).isNotNull() & (F.col(name) != "" if kind == "string" else F.lit(True)) for name, kind in layout.fields]
    valid = reduce(Column.__and__, filled, F.col("_n") == len(layout.fields))
    return typed.withColumn("is_valid", valid).drop("_n")


def load_strictly(spark: SparkSession, lines: DataFrame, output_path: str, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """Load the files of all folders in ``layouts`` and return one row per file with its count of invalid records.

    Writes to ``output_path``: ``report``, and ``tables/<folder>`` with the records of the files that were loaded.
    """
    invalid = F.col("is_record") & ~F.col("is_valid")
    marks = [strict_records(lines, folder, layout).select("file_name", "line_no", "is_record", invalid.alias("_invalid"))
             for folder, layout in layouts.items()]
    report = reduce(DataFrame.unionAll, marks).groupBy("file_name").agg(
        F.count_if("is_record").alias("n_records"), F.count_if("_invalid").alias("n_invalid"),
        F.min(F.when(F.col("_invalid"), F.col("line_no"))).alias("first_invalid"))
    report.withColumn("is_loaded", F.col("n_invalid") == 0).write.parquet(f"{output_path}/report")
    report = spark.read.parquet(f"{output_path}/report")
    loaded = report.where("is_loaded").select("file_name")
    for folder, layout in layouts.items():
        records = strict_records(lines, folder, layout).where("is_record").join(loaded, "file_name", "left_semi")
        records.select("file_name", "line_no", *[name for name, _ in layout.fields]).write.parquet(f"{output_path}/tables/{folder}")
    return report


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load whole landing files or refuse them, and report per file where its first invalid record is."""
    return load_strictly(spark, read_table(spark, data_dir, "raw_lines"), work_path(spark, "strict-load"))


# ----------------------------------------------------------------------------- reference SQL

#: Whether a text expression is a finite number.
NUMBER_SQL = r"regexp_matches({0}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST({0} AS DOUBLE))"


def _numbers(fields: str) -> str:
    return f"len(list_filter({fields}, lambda x: NOT coalesce({NUMBER_SQL.format('x')}, false))) = 0"


STRICT_FILE_LOAD_SQL = rf"""
WITH t AS (
  SELECT file_name, line_no, split_part(file_name, '/', 1) AS folder,
         CASE WHEN file_name LIKE 'feed/%' THEN regexp_replace(coalesce(line, ''), '\r$', '') ELSE coalesce(line, '') END AS text
  FROM raw_lines WHERE split_part(file_name, '/', 1) IN ('feed', 'aft', 'opening', 'points', 'iris') AND file_name LIKE '%/%'
), f AS (
  SELECT *, string_split(text, ',') AS a, folder <> 'feed' OR text NOT IN ('', 'customer,txn_id,date,amount') AS is_record FROM t
), v AS (
  SELECT *, coalesce(CASE folder
    WHEN 'feed' THEN len(a) = 4 AND a[1] <> '' AND regexp_matches(trim(a[2], ' '), '^[+-]?[0-9]+$')
      AND TRY_CAST(trim(a[2], ' ') AS BIGINT) IS NOT NULL AND regexp_matches(trim(a[3], ' '), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
      AND TRY_CAST(trim(a[3], ' ') AS DATE) IS NOT NULL AND {NUMBER_SQL.format("trim(a[4], ' ')")}
    WHEN 'aft' THEN len(a) = 10 AND {_numbers('a')}
    WHEN 'opening' THEN len(a) = 11 AND a[1] <> '' AND {_numbers('a[2:]')}
    WHEN 'points' THEN len(a) = 3 AND a[3] <> '' AND {_numbers('a[:2]')}
    ELSE len(a) = 5 AND a[5] <> '' AND {_numbers('a[:4]')} END, false) AS is_valid FROM f)
SELECT file_name, count(*) FILTER (is_record) AS n_records, count(*) FILTER (is_record AND NOT is_valid) AS n_invalid,
       min(line_no) FILTER (is_record AND NOT is_valid) AS first_invalid, count(*) FILTER (is_record AND NOT is_valid) = 0 AS is_loaded
FROM v GROUP BY file_name
"""
