"""Running totals, rank statistics, survival curves and closure risks against plain versions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tenure.operators import ranking, survival
from tenure.plans import stores


def test_running_totals_add_everything_before(spark):
    rows = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("k"), (F.col("id") % 5).alias("n"))
    got = ranking.running_totals(rows, ["k"], before="n", share="n").orderBy("k").collect()
    total = 0
    for r in got:
        assert r["before"] == r["share"] == total
        total += r["n"]
    assert ranking.running_totals(rows.limit(0), ["k"], before="n").count() == 0


def test_survival_curve_by_hand(spark):
    curve = lambda *rows: [tuple(r) for r in survival.survival_curve(
        spark.createDataFrame(rows, "t double, closed double"), "t", "closed").orderBy("t").collect()]
    assert curve((1.0, 1.0), (2.0, 0.0), (3.0, 1.0)) == [(1.0, 3, 1, pytest.approx(2 / 3)), (3.0, 1, 1, 0.0)]
    # two end at 5 of four at risk; the one open at 5 is still at risk there
    assert curve((5.0, 1.0), (5.0, 1.0), (5.0, 0.0), (9.0, 0.0)) == [(5.0, 4, 2, pytest.approx(0.5))]
    assert curve((5.0, 0.0)) == []


def test_concordance_equals_a_count_of_pairs(spark):
    rng = random.Random(4)
    rows = [(float(rng.randrange(1, 60)), float(rng.random() < 0.6), float(rng.randrange(20))) for _ in range(300)]
    measure = lambda rows: tuple(survival.concordance(
        spark.createDataFrame(rows, "t double, closed double, prediction double"), "t", "closed").first())
    pairs = [(a, b) for a in rows for b in rows if a[0] < b[0] and a[1] == 1]
    right = sum((a[2] < b[2]) + (a[2] == b[2]) / 2 for a, b in pairs)
    assert measure(rows) == (300, len(pairs), pytest.approx(right / len(pairs)))
    assert measure([(1.0, 1.0, 5.0), (2.0, 0.0, 4.0), (3.0, 1.0, 9.0)]) == (3, 2, 0.5)
    assert measure([(1.0, 0.0, 5.0), (1.0, 1.0, 4.0)]) == (2, 0, None)


def test_closure_risk_follows_the_conditional_distribution(spark):
    t, scale, horizon = 400.0, 0.7, 365.0
    rows = spark.createDataFrame([(t, p) for p in (300.0, 900.0, 1e6)], "t double, p double")
    got = [r[0] for r in rows.select(survival.closure_risk(F.col("t"), F.col("p"), scale, horizon)).collect()]
    alive = lambda t, p: math.exp(-((t / p) ** (1 / scale)))
    assert got == pytest.approx([1 - alive(t + horizon, p) / alive(t, p) for p in (300.0, 900.0, 1e6)])
    assert got == sorted(got, reverse=True) and got[2] > 0


def test_store_jobs_keep_their_laws(spark, mid_dir):
    risks = stores.open_store_closure_risk(spark, mid_dir).collect()
    valid = stores.survival_rows(stores.stores(spark, mid_dir))
    assert len(risks) == valid.where("closed = 0").count() and all(0 <= r["closure_risk"] <= 1 for r in risks)
    areas = stores.closure_auc_by_district(spark, mid_dir).collect()
    assert sum(r["n_pos"] + r["n_neg"] for r in areas) == stores.closure_rows(stores.stores(spark, mid_dir)).count()
    order = stores.survival_concordance(spark, mid_dir).first()
    assert order["n_rows"] == valid.count() and order["concordance"] > 0.6
