"""Model jobs over landing records, checked by their laws on the shared tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenure.plans import landing, modeling
from tenure.sources import landing as L
from tenure.sources.tables import read_table


def test_survival_quantile_report_laws(spark, mid_dir):
    rows = modeling.survival_quantile_report(spark, mid_dir).collect()
    assert len(rows) == landing.read_survival_lines(spark, mid_dir).count()
    ratios = []
    for r in rows:
        q30, q60, q10 = r["quantiles"]
        assert q10 < q30 < q60
        ratios.append(q60 / q30)
    assert max(ratios) - min(ratios) < 1e-9 * max(ratios)


def test_glm_evaluation_covers_every_line(spark, mid_dir):
    r = modeling.glm_fit_and_evaluate(spark, mid_dir).first()
    assert r["n_train"] + r["n_test"] == landing.read_libsvm_lines(spark, mid_dir).count()
    n = r["n_train"]
    rss = r["residual_deviance"]
    assert abs(r["dispersion"] - rss / (n - 13)) < 1e-9 * rss
    assert abs(r["aic"] - (n * (math.log(2 * math.pi * rss / n) + 1) + 2 + 2 * 13)) < 1e-6 * abs(r["aic"])
    assert 0 <= r["mae"] <= r["rmse"] and abs(r["rmse"] ** 2 - r["mse"]) < 1e-9 * r["mse"]


def test_tree_jobs_laws(spark, mid_dir):
    t = modeling.libsvm_tree_regression_job(spark, mid_dir).first()
    assert 1 <= t["num_nodes"] <= 63 and 0 <= t["mae"] <= t["rmse"]
    points = modeling.tree_classifier_job(spark, mid_dir).toPandas()
    names = set(r["class"] for r in landing.read_point_lines(spark, mid_dir).select("class").collect())
    assert set(points["predicted_class"]) <= names
    assert (points["is_correct"] == (points["predicted_class"] == points["class"])).all()
    iris = modeling.indexed_label_tree_job(spark, mid_dir).toPandas()
    assert (iris["prediction"] >= 0).all()
    hourly = modeling.hourly_demand_tree_job(spark, mid_dir).toPandas()
    assert np.allclose(hourly["abs_error"], (hourly["prediction"] - hourly["label"]).abs())


def test_model_comparison_and_cross_validation_pick_one_best(spark, mid_dir):
    table = modeling.lifetime_model_comparison(spark, mid_dir).toPandas()
    assert sorted(table["model"]) == ["glm", "survival", "tree"]
    assert table["is_best"].sum() == 1
    assert table.loc[table["is_best"], "rmse"].iloc[0] == table["rmse"].min()
    cv = modeling.survival_cross_validation(spark, mid_dir).toPandas()
    assert len(cv) == 6 and cv["is_best"].sum() == 1
    assert cv.loc[cv["is_best"], "mean_rmse"].iloc[0] == cv["mean_rmse"].min()


def test_kmeans_job_assigns_nearest_centres(spark, mid_dir):
    assigned = modeling.kmeans_clustering_job(spark, mid_dir).toPandas()
    centres = modeling.point_kmeans_centres(spark, mid_dir).toPandas().sort_values("cluster")
    rows = L.numeric_tokens(read_table(spark, mid_dir, "raw_lines"), ("points",)).toPandas()
    feats = dict(zip(rows["line_id"], rows["features"]))
    cen = np.array([list(c) for c in centres["center"]])
    for _, r in assigned.iterrows():
        d = ((np.array(feats[r["line_id"]]) - cen) ** 2).sum(1)
        assert r["cluster"] == int(np.argmin(d)) and abs(r["distance"] - d.min()) < 1e-9 * max(1, d.min())
    assert centres["n_rows"].sum() == len(assigned)


def test_token_model_reloads_identically(spark, mid_dir):
    r = modeling.token_logistic_auc(spark, mid_dir).first()
    assert r["reload_identical"] is True and 0 <= r["auc"] <= 1
    top = modeling.top_token_weights(spark, mid_dir).collect()
    weights = [w["weight"] for w in top]
    assert len(top) == 5 and weights == sorted(weights, reverse=True)
    assert all(w["feature"] >= 1 for w in top)


def test_hashed_tokens_match_brute_force_hash(spark, mid_dir):
    rows = L.parse_token_lines(read_table(spark, mid_dir, "raw_lines")).where(
        F.col("reason").isNull()).collect()
    from tests.test_functions import jvm_hash
    assert rows
    for r in rows:
        text = r["line"].split("\t", 1)[0].replace(" ", "")
        tokens = text.split(",")
        while tokens and tokens[-1] == "":
            tokens.pop()
        want = [float(jvm_hash(t)) for t in tokens[1:-1]] if len(tokens) >= 3 else []
        assert r["features"] == want


def test_prediction_report_is_a_total_order_top_k(spark):
    from tenure.operators.reports import prediction_report
    rows = [(i, float(i % 5), i * 1.0137) for i in range(40)]
    df = spark.createDataFrame(rows, "id bigint, label double, prediction double")
    got = prediction_report(df, ["id", "label", "prediction"], ["label", "id"], n=6, digits=2,
                            rounded=["prediction"]).collect()
    want = sorted(rows, key=lambda r: (r[1], r[0]))[:6]
    assert [(r["id"], r["label"]) for r in got] == [(w[0], w[1]) for w in want]
    assert [r["prediction"] for r in got] == [round(w[2], 2) for w in want]


def test_tree_rule_tables_are_consistent(spark, mid_dir):
    for table in (modeling.iris_tree_rules(spark, mid_dir), modeling.libsvm_tree_rules(spark, mid_dir)):
        nodes = {r["node_id"]: r for r in table.collect()}
        inner = [r for r in nodes.values() if not r["is_leaf"]]
        leaves = [r for r in nodes.values() if r["is_leaf"]]
        assert len(leaves) == len(inner) + 1
        for r in inner:
            assert r["left_child"] in nodes and r["right_child"] in nodes
            assert (r["threshold"] is None) != (r["left_categories"] is None)
            assert r["gain"] >= 0


def test_lifetime_workflow_outputs_reload_identically(spark, mid_dir, scratch):
    out = f"{scratch}/workflow"
    table = modeling.run_lifetime_workflow(spark, f"{mid_dir}/raw_lines.parquet", out).toPandas()
    checks = {r["model"]: r["mismatches"] for r in spark.read.parquet(f"{out}/reload_check").collect()}
    assert checks == {"survival": 0, "tree": 0, "glm": 0}
    predictions = spark.read.option("header", True).csv(f"{out}/predictions")
    n_test = predictions.where("model = 'glm'").count()
    assert predictions.count() == 3 * n_test and n_test > 0
    assert spark.read.parquet(f"{out}/quarantine").count() == landing.survival_line_rejects(spark, mid_dir).count()
    assert table["is_best"].sum() == 1
