"""Whole-file loading, typed profiles and lifetime forecasts on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.regression import AFTSurvivalRegressionModel

from tenure.plans import modeling, profiles, strict_load


def lines_of(spark, files: dict[str, list]):
    rows = [(name, k + 1, line) for name, lines in files.items() for k, line in enumerate(lines)]
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "line_id long, file_name string, line_no long, line string")


def test_one_invalid_record_refuses_its_file(spark, scratch):
    header = "customer,txn_id,date,amount"
    files = {
        "feed/good": [header, "", "C 1, 7 ,2024-02-29,-1e2\r", "C 1, 7 ,2024-02-29,-1e2\r", header + "\r"],
        "feed/header-only": [header],
        "feed/no-such-day": ["C1,1,2024-01-01,5", "C1,2,2023-02-29,5", "C1,3,2024-01-01,"],
        "feed/too-large": ["C1,9223372036854775808,2024-01-01,5"],
        "points/good": ["1,.5,red"], "points/blank": ["1,.5,red", ""], "points/null": [None], "points/nan": ["NaN,1,red"],
        "iris/wide": ["1,2,3,4,rose", "1,2,3,4,rose,"], "aft/huge": [",".join(["1"] * 9 + ["1e999"])], "notes/other": ["?"]}
    report = {r["file_name"]: tuple(r)[1:] for r in strict_load.load_strictly(spark, lines_of(spark, files), scratch + "/out").collect()}
    assert report == {
        "feed/good": (2, 0, None, True), "feed/header-only": (0, 0, None, True), "feed/no-such-day": (3, 2, 2, False),
        "feed/too-large": (1, 1, 1, False), "points/good": (1, 0, None, True), "points/blank": (2, 1, 2, False),
        "points/null": (1, 1, 1, False), "points/nan": (1, 1, 1, False), "iris/wide": (2, 1, 2, False), "aft/huge": (1, 1, 1, False)}
    stored = {folder: [tuple(r) for r in spark.read.parquet(f"{scratch}/out/tables/{folder}").collect()] for folder in strict_load.LAYOUTS}
    record = ("C 1", 7, dt.date(2024, 2, 29), -100.0)
    assert sorted(stored["feed"]) == [("feed/good", 3, *record), ("feed/good", 4, *record)]
    assert stored["points"] == [("points/good", 1, 1.0, 0.5, "red")]
    assert stored["aft"] == stored["opening"] == stored["iris"] == []


def test_lifetime_forecasts_follow_the_saved_model(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/raw_lines.parquet")
    rows = modeling.run_lifetime_forecast(spark, lines, f"{scratch}/out").collect()
    model = AFTSurvivalRegressionModel.load(f"{scratch}/out/model")
    for r in rows:
        for name, share in (("q10", 0.1), ("q30", 0.3), ("q60", 0.6)):
            assert r[name] == pytest.approx(r["prediction"] * (-math.log(1 - share)) ** model.scale, rel=1e-9)
    shares = spark.read.parquet(f"{scratch}/out/calibration").first()
    assert shares["n"] == len(rows) > 0
    assert shares["q30"] == pytest.approx(sum(math.exp(r["label"]) <= r["q30"] for r in rows) / len(rows))
