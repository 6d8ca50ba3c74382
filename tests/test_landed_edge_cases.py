"""Odd numbers, line ends, repeated deliveries and restarts.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenure.functions import UNSIGNED_DECIMAL_PATTERN, to_double_if
from tenure.operators.linear import family_sweep
from tenure.plans.feed import load_purchase_feed
from tenure.plans.landing import describe_hourly_rows
from tenure.plans.modeling import point_token_rows
from tenure.sources import landing as L
from tenure.streaming import daily


def test_numbers_must_be_finite_and_match_to_the_end(spark):
    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("2\r",), ("2\n",), ("2.5",), (None,)], "t string")
    assert [r[0] for r in rows.select(to_double_if(F.col("t"))).collect()] == [None, None, None, None, 2.5, None]
    assert rows.where(F.col("t").rlike(UNSIGNED_DECIMAL_PATTERN)).count() == 1


def _lines(spark, *lines):
    return spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")


def test_one_carriage_return_is_removed(spark):
    parsed = L.parse_feed_lines(_lines(spark, (1, "feed/a", 1, "C1,1,2024-01-01,5\r"), (2, "feed/a", 2, "C1,2,2024-01-01,5\r\r")))
    assert [r["reason"] for r in parsed.orderBy("line_id").collect()] == [None, "amount"]


def test_feed_keeps_the_first_line_in_any_file_order_and_repeats_no_reject(spark, scratch):
    a = (1, "feed/a", 1, "C1,7,2024-01-01,5")
    b, bad = (2, "feed/b", 1, "C2,7,2024-01-02,6"), (3, "feed/b", 2, "nonsense")
    paths = [f"{scratch}/{x}" for x in ("table", "rejects", "registry")]
    load_purchase_feed(spark, _lines(spark, b, bad), *paths)
    # a run that recorded its files and stopped before it was done
    spark.createDataFrame([("feed/c", "stopped")], "file_name string, run string").write.mode("append").parquet(f"{paths[2]}/planned")
    c = (4, "feed/c", 1, "also nonsense")
    table = load_purchase_feed(spark, _lines(spark, a, b, bad, c), *paths)
    assert [(r["txn_id"], r["customer_id"]) for r in table.collect()] == [(7, "C1")]
    assert sorted(r["line_id"] for r in spark.read.parquet(paths[1]).collect()) == [3, 4]


def test_rows_that_arrive_later_on_an_applied_day_are_loaded(spark, scratch):
    schema = "txn_id long, customer_id string, txn_date date, amount double, channel string, loaded_at timestamp_ntz"
    row = lambda i, hour: (i, "C1", dt.date(2024, 1, 1), 1.0, "web", dt.datetime(2024, 1, 2, hour))
    target = f"{scratch}/t", f"{scratch}/s"
    daily.apply_daily_batches(spark, spark.createDataFrame([row(1, 9)], schema), *target)
    both = spark.createDataFrame([row(1, 9), row(2, 18)], schema)
    assert {r["txn_id"] for r in daily.apply_daily_batches(spark, both, *target).collect()} == {1, 2}


def test_sweep_reports_only_unsupported_pairs(spark):
    from pyspark.ml.linalg import Vectors
    rows = spark.createDataFrame([(-1.0, Vectors.dense(1.0)), (2.0, Vectors.dense(2.0))], ["label", "features"])
    assert family_sweep(spark, rows, [("poisson", "probit", "label")]).first()["status"] == "unsupported"
    with pytest.raises(Exception):
        family_sweep(spark, rows, [("poisson", "log", "label")])


def test_opening_and_sparse_lines_are_quarantined_with_a_reason(spark):
    good = "S1," + ",".join("12345678") + ",2.5,x"
    opening = L.parse_opening_lines(_lines(
        spark, (1, "opening/a", 1, good), (2, "opening/a", 2, good + ","), (3, "opening/a", 3, good.replace("2.5", "?"))))
    assert [tuple(r) for r in L.accepted(opening, ["line_id", "code", "label"]).collect()] == [(1, "S1", 2.5)]
    assert {(r["line_id"], r["reason"]) for r in L.rejected(opening).collect()} == {(2, "field_count"), (3, "label")}
    sparse = L.parse_libsvm_lines(_lines(
        spark, (1, "libsvm/a", 1, "1 2:0.5 12:3"), (2, "libsvm/a", 2, "1 3:1 2:1"), (3, "libsvm/a", 3, "1 13:1"),
        (4, "libsvm/a", 4, "x 1:1"), (5, "libsvm/a", 5, "1 1:a")))
    assert [r["features"] for r in L.accepted(sparse, ["features"]).collect()] == [[0, 0.5, *[0] * 9, 3]]
    assert {(r["line_id"], r["reason"]) for r in L.rejected(sparse).collect()} == {
        (2, "order"), (3, "index"), (4, "label"), (5, "pair")}


def test_no_line_brings_in_a_number_that_is_too_large(spark):
    sparse = L.parse_libsvm_lines(_lines(
        spark, (1, "libsvm/a", 1, "1 1:1e999"), (2, "libsvm/a", 2, "1 99999999999:1"), (3, "libsvm/a", 3, "1 1:2:3"), (4, "libsvm/a", 4, "1 1:1e9")))
    assert [(r["line_id"], r["reason"]) for r in sparse.orderBy("line_id").collect()] == [(1, "pair"), (2, "index"), (3, "pair"), (4, None)]
    points = point_token_rows(_lines(spark, (1, "points/a", 1, "9" * 400 + ",2,x"), (2, "points/a", 2, "1,2,x")))
    assert [r["line_id"] for r in points.collect()] == [2]
    hour = lambda i, temp: (i, "hour/a", i, f"{i},2011-01-01,1,0,1,0,0,6,0,1,{temp},0.3,0.8,0,3,13,16")
    described = describe_hourly_rows(L.parse_hourly_lines(_lines(spark, hour(2, "0.24"), hour(3, "1e9"), hour(4, "1e300")))).collect()
    assert {r["line_id"]: r["description"].split(", ")[7] for r in described} == {2: "temp 9", 3: "temp 41000000000"}
