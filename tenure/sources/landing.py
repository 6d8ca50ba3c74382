"""Parsers for landing text, one row per line.

Landing files arrive as text in fixed positional layouts.  Each parser takes
a frame of lines (``line_id, file_name, line_no, line``), selects one landing
folder and returns typed columns plus ``reason``: null for a valid record,
otherwise the first rule the line breaks.  :func:`accepted` and
:func:`rejected` split the result; the rejects are the quarantine.

Parsing is plain column expressions (split, regex checks, ``try_`` casts), so
it runs inside the scan stage with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.functions.numbers import (
    DECIMAL_PATTERN, INTEGER_PATTERN, UNSIGNED_DECIMAL_PATTERN, is_number, to_double_if,
)
from tenure.functions.strings import java_string_hash, split_drop_trailing, split_keep_empty

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]
FEED_HEADER = "customer,txn_id,date,amount"
HOURLY_COLUMNS = [
    ("instant", "bigint"), ("dteday", "date"), ("season", "int"), ("yr", "int"),
    ("mnth", "int"), ("hr", "int"), ("holiday", "int"), ("weekday", "int"),
    ("workingday", "int"), ("weathersit", "int"), ("temp", "double"), ("atemp", "double"),
    ("hum", "double"), ("windspeed", "double"), ("casual", "int"), ("registered", "int"),
    ("cnt", "int"),
]
HOURLY_FEATURES = ["season", "mnth", "hr", "holiday", "weekday", "workingday",
                   "weathersit", "temp", "atemp", "hum", "windspeed"]


def folder_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Lines whose file lies under ``folder/`` (a prefix filter pushed to the scan)."""
    return lines.select(*LINE_COLUMNS).where(F.col("file_name").startswith(f"{folder}/"))


def folder_of(file_name: Column) -> Column:
    """The landing folder: the file name up to its first '/'."""
    return F.substring_index(file_name, "/", 1)


def accepted(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Valid records only, projected to ``columns``."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with the first rule they break."""
    return parsed.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def _field(fields: Column, pos: int) -> Column:
    """Field at a 0-based position; negative positions count from the end."""
    return F.try_element_at(fields, F.lit(pos + 1 if pos >= 0 else pos))


def _num(fields: Column, pos: int) -> Column:
    return _field(fields, pos).try_cast("double")


def _first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failing check (a check is a 'passes' condition)."""
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def _split_stage(df: DataFrame, text: Column, sep: str = ",", drop_trailing: bool = False) -> DataFrame:
    """Add ``_f``, the split fields, computed once per line however often later expressions use them."""
    return _computed_once(df, "_f", split_drop_trailing(text, sep) if drop_trailing else split_keep_empty(text, sep))


def _computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression runs once per row.

    A filter on ``reason`` moves below plain projections and takes their
    expressions along, once per reference, so each line would be split again
    for every rule.  Filters do not move below an ``explode``, here of one value.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


# --------------------------------------------------------------------------- survival records

def parse_survival_lines(lines: DataFrame, folder: str = "aft", n_fields: int = 10,
                         label_pos: int = 0, feature_pos: Sequence[int] = range(1, 9),
                         censor_pos: int = -1) -> DataFrame:
    """Survival records ``label, f1..f8, censor`` by position.

    Valid lines have exactly ``n_fields`` comma fields (empty trailing fields
    count), every field a finite number, label > 0 and censor 0 or 1
    (1 = event observed).  Output: line columns, label, censor, features, reason.
    """
    f = F.col("_f")
    typed = _split_stage(folder_lines(lines, folder), F.col("line")).select(
        *LINE_COLUMNS, F.size(f).alias("_n"),
        F.forall(f, lambda x: is_number(x)).alias("_numeric"),
        _num(f, label_pos).alias("label"), _num(f, censor_pos).alias("censor"),
        F.array(*[_num(f, p) for p in feature_pos]).alias("features"))
    reason = _first_failure([
        ("field_count", F.col("_n") == n_fields),
        ("number", F.col("_numeric")),
        ("label", F.col("label") > 0),
        ("censor", F.col("censor").isin(0.0, 1.0)),
    ])
    return typed.select(*LINE_COLUMNS, "label", "censor", "features", reason.alias("reason"))


def parse_opening_lines(lines: DataFrame, folder: str = "opening", n_fields: int = 11,
                        feature_pos: Sequence[int] = range(1, 9), label_pos: int = -2,
                        code_pos: int = 0) -> DataFrame:
    """Opening records ``code, f1..f8, label, flag``; fields 1-9 must be numbers."""
    f = F.col("_f")
    numeric = F.lit(True)
    for p in feature_pos:
        numeric = numeric & is_number(_field(f, p))
    typed = _split_stage(folder_lines(lines, folder), F.col("line")).select(
        *LINE_COLUMNS, F.size(f).alias("_n"), numeric.alias("_numeric"),
        is_number(_field(f, label_pos)).alias("_labelled"), _field(f, code_pos).alias("code"),
        F.array(*[_num(f, p) for p in feature_pos]).alias("features"),
        _num(f, label_pos).alias("label"))
    reason = _first_failure([
        ("field_count", F.col("_n") == n_fields),
        ("feature", F.col("_numeric")),
        ("label", F.col("_labelled")),
    ])
    return typed.select(*LINE_COLUMNS, "code", "features", "label", reason.alias("reason"))


# --------------------------------------------------------------------------- sparse vectors

def parse_libsvm_lines(lines: DataFrame, folder: str = "libsvm", width: int = 12) -> DataFrame:
    """``label i:v ...`` with 1-based strictly ascending indices into a dense array."""
    tokens = F.col("_f")
    pair = F.transform(
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda t: F.struct(
            F.substring_index(t, ":", 1).try_cast("int").alias("i"),
            F.when(F.instr(t, ":") > 0, F.substring_index(t, ":", -1)).try_cast("double").alias("v"),
            (t.rlike(r"^-?[0-9]+:[^:]*\z") & is_number(F.substring_index(t, ":", -1))).alias("ok")))
    pair_stage = _computed_once(_split_stage(folder_lines(lines, folder), F.col("line"), " "), "_pairs", pair).select(
        *LINE_COLUMNS, F.get(tokens, 0).alias("_label"), "_pairs")
    pairs = F.col("_pairs")
    ascending = F.aggregate(pairs, F.lit(0), lambda last, p: F.when(p["i"] > last, p["i"])).isNotNull()
    reason = _first_failure([
        ("label", is_number(F.col("_label"))),
        ("pair", F.forall(pairs, lambda p: p["ok"])),
        ("index", F.forall(pairs, lambda p: F.coalesce((p["i"] >= 1) & (p["i"] <= width), F.lit(False)))),
        ("order", ascending),
    ])
    dense = F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda j: F.aggregate(pairs, F.lit(0.0).cast("double"),
                              lambda acc, p: acc + F.when(p["i"] == j, p["v"]).otherwise(F.lit(0.0))))
    return (pair_stage.withColumn("reason", reason)
            .select(*LINE_COLUMNS, F.col("_label").try_cast("double").alias("label"),
                    F.when(F.col("reason").isNull(), dense).alias("features"), "reason"))


# --------------------------------------------------------------------------- hourly rentals

def parse_hourly_lines(lines: DataFrame, folder: str = "hour") -> DataFrame:
    """Hourly rental CSV rows; line 1 of each file (the header) is skipped.

    Empty fields become null; a non-numeric field or a wrong field count
    rejects the line.  ``complete`` marks rows with no null field.
    """
    f = F.col("_f")
    date_shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    typed, oks = [], []
    for pos, (name, dtype) in enumerate(HOURLY_COLUMNS):
        raw = _field(f, pos)
        if dtype == "date":
            value = F.when(raw.rlike(date_shape), F.try_to_date(raw, "yyyy-MM-dd"))
        elif dtype == "double":
            value = F.when(is_number(raw), raw.try_cast("double"))
        else:
            value = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))
        typed.append(value.alias(name))
        oks.append(((raw == "") | value.isNotNull()).alias(f"_ok_{name}"))
    stage = (_split_stage(folder_lines(lines, folder).where(F.col("line_no") > 1), F.col("line"))
             .select(*LINE_COLUMNS, F.size(f).alias("_n"), *typed, *oks))
    reason = _first_failure([("field_count", F.col("_n") == len(HOURLY_COLUMNS))]
                            + [(name, F.col(f"_ok_{name}")) for name, _ in HOURLY_COLUMNS])
    complete = F.lit(True)
    for name, _ in HOURLY_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    names = [name for name, _ in HOURLY_COLUMNS]
    return stage.select(*LINE_COLUMNS, *names, reason.alias("reason"), complete.alias("complete"))


# --------------------------------------------------------------------------- labelled points

def parse_point_lines(lines: DataFrame, folder: str = "points") -> DataFrame:
    """Points ``x1,x2,class``: numbers in any form, class non-empty and kept as written."""
    f = F.col("_f")
    stage = _split_stage(folder_lines(lines, folder), F.col("line")).select(
        *LINE_COLUMNS, F.size(f).alias("_n"),
        (is_number(_field(f, 0)) & is_number(_field(f, 1))).alias("_numeric"),
        F.array(_num(f, 0), _num(f, 1)).alias("features"), _field(f, 2).alias("class"))
    reason = _first_failure([
        ("field_count", F.col("_n") == 3),
        ("number", F.col("_numeric")),
        ("class", F.length("class") > 0),
    ])
    return stage.select(*LINE_COLUMNS, "features", "class", reason.alias("reason"))


def parse_iris_lines(lines: DataFrame, folder: str = "iris") -> DataFrame:
    """Iris-like ``x1,x2,x3,x4,class``: features are fields 1-3, field 4 is skipped."""
    f = F.col("_f")
    stage = _split_stage(folder_lines(lines, folder), F.col("line")).select(
        *LINE_COLUMNS, F.size(f).alias("_n"),
        (is_number(_field(f, 0)) & is_number(_field(f, 1)) & is_number(_field(f, 2)))
        .alias("_numeric"),
        F.array(_num(f, 0), _num(f, 1), _num(f, 2)).alias("features"),
        _field(f, 4).alias("class"))
    reason = _first_failure([
        ("field_count", F.col("_n") == 5),
        ("number", F.col("_numeric")),
    ])
    return stage.select(*LINE_COLUMNS, "features", "class", reason.alias("reason"))


def numeric_tokens(lines: DataFrame, folders: Sequence[str] = ("points", "iris")) -> DataFrame:
    """Each line's comma tokens that fully match an unsigned decimal, in order.

    Trailing empty tokens are dropped first; signs, exponents, spaces and words
    do not match, so ``5.1,-2,1e3,.5,7,rose`` gives ``[5.1, 0.5, 7.0]``.
    """
    cond = None
    for folder in folders:
        c = F.col("file_name").startswith(f"{folder}/")
        cond = c if cond is None else cond | c
    kept = F.filter(F.col("_f"), lambda t: t.rlike(UNSIGNED_DECIMAL_PATTERN))
    return (_split_stage(lines.select(*LINE_COLUMNS).where(cond), F.col("line"), drop_trailing=True)
            .select("line_id", F.transform(kept, lambda t: t.cast("double")).alias("features")))


# --------------------------------------------------------------------------- token records

def parse_token_lines(lines: DataFrame, folder: str = "tokens") -> DataFrame:
    """Token records: label then string tokens, hashed to numeric features.

    The text before the first tab is taken, every space removed and the rest
    split on commas with trailing empty tokens dropped.  The first token is the
    integer label; the tokens after it, except the last, are features, each
    mapped to its 32-bit JVM string hash.
    """
    text = F.replace(F.substring_index(F.col("line"), "\t", 1), F.lit(" "), F.lit(""))
    tokens = F.col("_f")
    n = F.size(tokens)
    label_text = F.try_element_at(tokens, F.lit(1))
    body = F.when(n >= 3, F.slice(tokens, 2, n - 2)).otherwise(F.array().cast("array<string>"))
    stage = _split_stage(folder_lines(lines, folder), text, drop_trailing=True).select(
        *LINE_COLUMNS,
        F.when(label_text.rlike(INTEGER_PATTERN), label_text.try_cast("int")).alias("label"),
        F.transform(body, lambda t: java_string_hash(t).cast("double")).alias("features"))
    reason = _first_failure([("label", F.col("label").isNotNull())])
    return stage.select(*LINE_COLUMNS, "label", "features", reason.alias("reason"))


# --------------------------------------------------------------------------- purchase feed

def parse_feed_lines(lines: DataFrame, folder: str = "feed") -> DataFrame:
    """Purchase feed lines ``customer,txn_id,yyyy-MM-dd,amount``.

    One trailing carriage return is removed.  Empty and header lines are
    ``skipped`` (neither valid nor rejected).  Rules, in order: field_count,
    customer (non-empty, kept as written), txn_id (integer after trimming),
    date (a real calendar date after trimming), amount (decimal after trimming).
    """
    f = F.col("_f")
    text_stage = folder_lines(lines, folder).withColumn(
        "_text", F.regexp_replace(F.col("line"), r"\r\z", ""))
    fields = _split_stage(text_stage, F.col("_text")).select(
        *LINE_COLUMNS, "_text", F.size(f).alias("_n"), _field(f, 0).alias("customer_id"),
        *[F.trim(_field(f, i)).alias(f"_t{i}") for i in (1, 2, 3)])
    typed = fields.select(
        *LINE_COLUMNS, "_n", "customer_id",
        F.when(F.col("_t1").rlike(INTEGER_PATTERN), F.col("_t1").try_cast("bigint")).alias("txn_id"),
        F.when(F.col("_t2").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_date(F.col("_t2"), "yyyy-MM-dd")).alias("txn_date"),
        to_double_if(F.col("_t3"), DECIMAL_PATTERN).alias("amount"),
        ((F.col("_text") == "") | (F.col("_text") == FEED_HEADER)).alias("skipped"))
    reason = F.when(~F.col("skipped"), _first_failure([
        ("field_count", F.col("_n") == 4),
        ("customer", F.length("customer_id") > 0),
        ("txn_id", F.col("txn_id").isNotNull()),
        ("date", F.col("txn_date").isNotNull()),
        ("amount", F.col("amount").isNotNull()),
    ]))
    return typed.select(*LINE_COLUMNS, "customer_id", "txn_id", "txn_date", "amount", "skipped",
                        reason.alias("reason"))


def valid_feed(parsed: DataFrame) -> DataFrame:
    """Valid, non-skipped feed records."""
    return parsed.where(~F.col("skipped") & F.col("reason").isNull())


def first_line_per_txn(valid: DataFrame) -> DataFrame:
    """One row per txn_id: the valid line with the smallest line_id.

    A grouped ``min_by`` is a partial aggregation, so repeated lines are
    reduced map-side before the shuffle.
    """
    row = F.struct("customer_id", "txn_date", "amount", "file_name", "line_no", "line_id")
    return (valid.groupBy("txn_id")
            .agg(F.min_by(row, F.col("line_id")).alias("r"))
            .select("txn_id", "r.customer_id", "r.txn_date", "r.amount", "r.file_name",
                    "r.line_no", "r.line_id"))


def text_lines(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Line text of one folder (or all) with its line id."""
    base = lines.select(*LINE_COLUMNS)
    if folder is not None:
        base = base.where(F.col("file_name").startswith(f"{folder}/"))
    return base
