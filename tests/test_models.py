"""Fitted models checked against closed forms, optimality laws and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenure.operators import clustering as K
from tenure.operators import features as FE
from tenure.operators import linear as LM
from tenure.operators import survival as SV

COLS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def linear_data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 3)) * [1.0, 5.0, 0.2] + [0, 10, 1]
    y = 2.0 + x @ [1.5, -0.3, 4.0] + rng.normal(scale=2.0, size=3000)
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double, label double")
    return FE.assemble_vector(df, COLS).cache(), x, y


def _pop_cov(x, y):
    xc, yc = x - x.mean(0), y - y.mean()
    return xc.T @ xc / len(y), xc.T @ yc / len(y), y.std()


def test_gaussian_glm_solves_penalised_normal_equations(linear_data):
    df, x, y = linear_data
    model = LM.fit_glm(df, reg=0.3)
    C, c, sy = _pop_cov(x, y)
    beta = model.coefficients.toArray()
    lhs = (C + (0.3 / sy) * np.diag(np.diag(C))) @ beta
    assert np.allclose(lhs, c, rtol=1e-6, atol=1e-6)
    assert abs(model.intercept - (y.mean() - x.mean(0) @ beta)) < 1e-6


def test_least_squares_residual_laws(spark, linear_data):
    df, x, y = linear_data
    model = LM.fit_linear(df, solver="normal")
    want = np.linalg.lstsq(np.c_[x, np.ones(len(y))], y, rcond=None)[0]
    assert np.allclose(model.coefficients.toArray(), want[:3], atol=1e-8)
    res = model.transform(df).select((F.col("label") - F.col("prediction")).alias("r"), *COLS)
    sums = res.agg(F.sum("r"), *[F.sum(F.col("r") * F.col(c)) for c in COLS]).first()
    assert all(abs(v) < 1e-6 for v in sums)


def test_elastic_net_meets_optimality_conditions(linear_data):
    df, x, y = linear_data
    reg, mix = 0.3, 0.8
    model = LM.fit_linear(df, reg=reg, elastic_net=mix, max_iter=1000, tol=1e-12, solver="normal")
    C, c, sy = _pop_cov(x, y)
    s = x.std(0)
    beta = model.coefficients.toArray()
    grad = -c + C @ beta + reg * (1 - mix) / sy * s ** 2 * beta
    for j in range(3):
        if beta[j] != 0:
            assert abs(grad[j] + reg * mix * s[j] * np.sign(beta[j])) < 1e-4
        else:
            assert abs(grad[j]) <= reg * mix * s[j] + 1e-6


def test_glm_summary_fit_statistics(spark, linear_data):
    df, x, y = linear_data
    model = LM.fit_glm(df, reg=0.0)
    table = LM.glm_summary_table(spark, model, COLS).collect()
    assert [r["term"] for r in table] == COLS + ["intercept"]
    rss = float(np.sum((y - model.intercept - x @ model.coefficients.toArray()) ** 2))
    n = len(y)
    r = table[0]
    assert abs(r["residual_deviance"] - rss) < 1e-6 * rss
    assert abs(r["dispersion"] - rss / (n - 4)) < 1e-6 * rss
    assert (r["residual_df"], r["null_df"]) == (n - 4, n - 1)
    assert abs(r["aic"] - (n * (math.log(2 * math.pi * rss / n) + 1) + 2 + 2 * 4)) < 1e-6 * n
    assert all(0 <= row["p_value"] <= 1 for row in table)


def test_logistic_without_intercept_is_log_odds(spark):
    rows = [(1.0, 1.0)] * 30 + [(1.0, 0.0)] * 10 + [(0.0, 1.0)] * 5 + [(0.0, 0.0)] * 5
    df = FE.assemble_vector(spark.createDataFrame(rows, "x double, label double"), ["x"])
    model = LM.fit_logistic(df, fit_intercept=False)
    assert abs(model.coefficients[0] - math.log(30 / 10)) < 1e-6


def test_logistic_gradient_vanishes(spark, linear_data):
    df, x, y = linear_data
    binary = df.withColumn("label", (F.col("label") > 20).cast("double"))
    model = LM.fit_logistic(binary, fit_intercept=False)
    beta = model.coefficients.toArray()
    lab = (y > 20).astype(float)
    p = 1 / (1 + np.exp(-(x @ beta)))
    assert np.allclose((lab - p) @ x / len(y), 0, atol=1e-5)


def test_poisson_reproduces_group_means(spark):
    rows = [(0.0, float(v)) for v in (1, 2, 3, 6)] + [(1.0, float(v)) for v in (10, 12, 14)]
    df = FE.assemble_vector(spark.createDataFrame(rows, "x double, label double"), ["x"])
    model = LM.fit_glm(df, family="poisson", link="log", reg=0.0)
    assert abs(math.exp(model.intercept) - 3.0) < 1e-6
    assert abs(math.exp(model.intercept + model.coefficients[0]) - 12.0) < 1e-6


def test_family_sweep_reports_unsupported(spark, linear_data):
    df, _, y = linear_data
    data = df.withColumn("count", F.abs(F.round("label"))).withColumn(
        "flag", (F.col("label") > 20).cast("double"))
    table = LM.family_sweep(spark, data, [("gaussian", "identity", "label"),
                                          ("poisson", "log", "count"),
                                          ("binomial", "logit", "flag"),
                                          ("binomial", "identity", "flag")]).collect()
    status = {(r["family"], r["link"]): r["status"] for r in table}
    assert status[("binomial", "identity")] == "unsupported"
    assert sum(1 for v in status.values() if v == "ok") == 3
    gauss = [r for r in table if r["family"] == "gaussian"][0]
    ols = LM.fit_linear(df, solver="normal")
    rss = ols.transform(df).agg(F.sum((F.col("label") - F.col("prediction")) ** 2)).first()[0]
    assert abs(gauss["deviance"] - rss) < 1e-6 * rss


@pytest.fixture(scope="module")
def survival_data(spark):
    rng = np.random.default_rng(11)
    n = 4000
    x = rng.normal(size=(n, 2))
    log_t = 3.0 + x @ [0.5, -0.25] + 0.7 * np.log(-np.log(rng.uniform(size=n)))
    t = np.exp(log_t)
    cens = np.exp(rng.normal(3.5, 1.0, size=n))
    label, event = np.minimum(t, cens), (t <= cens).astype(float)
    rows = [(i, float(label[i]), float(event[i]), float(x[i, 0]), float(x[i, 1])) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, label double, censor double, a double, b double")
    return FE.assemble_vector(df, ["a", "b"]).cache(), x, label, event


def test_weibull_score_equations(survival_data):
    df, x, t, d = survival_data
    model = SV.fit_aft(df)
    beta, b, s = model.coefficients.toArray(), model.intercept, model.scale
    z = (np.log(t) - x @ beta - b) / s
    ez = np.exp(z)
    assert abs(np.mean(ez - d)) < 1e-5
    assert abs(np.mean(d + (d - ez) * z)) < 1e-5
    assert np.allclose((ez - d) @ x / len(t), 0, atol=1e-5)
    assert abs(b - 3.0) < 0.1 and abs(s - 0.7) < 0.05


def test_survival_quantiles_follow_the_formula(survival_data):
    df, x, t, d = survival_data
    model = SV.fit_aft(df)
    scored = SV.survival_quantiles(model, df, [0.3, 0.6, 0.1]).select("prediction", "quantiles").collect()
    for r in scored[:50]:
        want = [r["prediction"] * (-math.log(1 - p)) ** model.scale for p in (0.3, 0.6, 0.1)]
        assert np.allclose(r["quantiles"], want, rtol=1e-9)
        assert r["quantiles"][2] < r["quantiles"][0] < r["quantiles"][1]


def test_kmeans_assigns_nearest_centre(spark):
    rng = np.random.default_rng(2)
    pts = np.r_[rng.normal(0, 1, (200, 2)), rng.normal(8, 1, (200, 2)), rng.normal([0, 9], 1, (200, 2))]
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)],
                               "id bigint, features array<double>")
    model = K.fit_kmeans(FE.to_vector(df, "features", "vec"), features="vec")
    centres = K.ordered_centres(model)
    assigned = K.assign_nearest(df, centres).orderBy("id").collect()
    cen = np.array(centres)
    d = ((pts[:, None, :] - cen[None, :, :]) ** 2).sum(-1)
    assert [r["cluster"] for r in assigned] == list(d.argmin(1))
    assert np.allclose([r["distance"] for r in assigned], d.min(1))
    summary = {r["cluster"]: r for r in K.cluster_summary(spark, K.assign_nearest(df, centres), centres).collect()}
    for k in range(3):
        members = pts[d.argmin(1) == k]
        assert summary[k]["n_rows"] == len(members)
        assert np.allclose(summary[k]["center"], members.mean(0), atol=1e-3)


def test_lasso_path_properties(spark, linear_data):
    df, x, y = linear_data
    data = df.select(*COLS, "label")
    path = LM.lasso_aic_path(spark, data, COLS, n_alphas=6).orderBy(F.desc("alpha")).collect()
    assert path[0]["n_nonzero"] == 0
    assert sum(r["is_best"] for r in path) == 1
    assert path[-1]["n_nonzero"] == 3
    assert path[-1]["rss"] <= path[0]["rss"]


def test_lasso_path_matches_spark_lasso_and_row_rss(spark, linear_data):
    df, x, y = linear_data
    n, rss_ols, path = LM.lasso_path(df.select(*COLS, "label"), COLS, n_alphas=6)
    want_ols = float(np.sum((y - np.c_[x, np.ones(len(y))] @ np.linalg.lstsq(
        np.c_[x, np.ones(len(y))], y, rcond=None)[0]) ** 2))
    assert abs(rss_ols - want_ols) < 1e-6 * want_ols
    alpha, beta, intercept, rss = path[3]
    model = LM.fit_linear(df, reg=alpha, elastic_net=1.0, max_iter=1000, tol=1e-12,
                          standardization=False, solver="normal")
    assert np.allclose(beta, model.coefficients.toArray(), rtol=1e-5, atol=1e-7)
    assert abs(intercept - model.intercept) < 1e-5 * max(1.0, abs(intercept))
    row_rss = float(np.sum((y - intercept - x @ beta) ** 2))
    assert abs(rss - row_rss) < 1e-6 * row_rss


def test_feature_scaling_and_splits(spark):
    df = spark.createDataFrame([(i, float(i % 7), float(i % 3) - 1) for i in range(1, 2001)],
                               "id bigint, u double, v double")
    unit = FE.unit_norm_columns(df, ["u", "v"]).agg(F.sum(F.col("u") ** 2), F.sum(F.col("v") ** 2)).first()
    assert abs(unit[0] - 1) < 1e-12 and abs(unit[1] - 1) < 1e-12
    a = {r["id"]: r["split"] for r in FE.keyed_split(df, "id").collect()}
    b = {r["id"]: r["split"] for r in FE.keyed_split(df.repartition(5), "id").collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.7) < 0.05
    folds = {r["fold"] for r in FE.keyed_folds(df, "id", 3).collect()}
    assert folds == {0, 1, 2}
