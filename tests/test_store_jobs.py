"""Store and purchase jobs on the shared tables, checked by their laws and by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tenure.operators.features import STORE_FEATURES
from tenure.operators.linear import fit_linear
from tenure.plans import purchases, stores


@pytest.fixture(scope="module")
def store_rows(spark, mid_dir):
    return stores.stores(spark, mid_dir).toPandas()


def complete(pdf, extra=("lifetime_days",)):
    cols = STORE_FEATURES + list(extra)
    out = pdf.dropna(subset=cols)
    if "lifetime_days" in extra:
        out = out[out["lifetime_days"] > 0]
    return out.drop_duplicates()


def test_least_squares_matches_numpy(spark, mid_dir, store_rows):
    got = {r["term"]: r["coefficient"] for r in stores.fit_least_squares(spark, mid_dir).collect()}
    rows = complete(store_rows)
    x = np.c_[rows[STORE_FEATURES].to_numpy(), np.ones(len(rows))]
    want = np.linalg.lstsq(x, rows["lifetime_days"].to_numpy(), rcond=None)[0]
    assert np.allclose([got[c] for c in STORE_FEATURES] + [got["intercept"]], want, rtol=1e-6, atol=1e-8)


def test_gaussian_glm_equations_on_store_rows(spark, mid_dir, store_rows):
    got = {r["term"]: r["coefficient"] for r in stores.fit_gaussian_glm(spark, mid_dir).collect()}
    rows = complete(store_rows)
    x, y = rows[STORE_FEATURES].to_numpy(), rows["lifetime_days"].to_numpy()
    xc, yc = x - x.mean(0), y - y.mean()
    cov, cxy = xc.T @ xc / len(y), xc.T @ yc / len(y)
    beta = np.array([got[c] for c in STORE_FEATURES])
    lhs = (cov + (0.3 / y.std()) * np.diag(np.diag(cov))) @ beta
    assert np.allclose(lhs, cxy, rtol=1e-6, atol=1e-6 * np.abs(cxy).max())


def test_metrics_and_residuals_agree(spark, mid_dir):
    m = stores.lifetime_regression_metrics(spark, mid_dir).first()
    res = stores.glm_deviance_residuals(spark, mid_dir).toPandas()["residual"].to_numpy()
    assert m["n"] == len(res)
    assert abs(m["mse"] - np.mean(res ** 2)) < 1e-6 * m["mse"]
    assert abs(m["mae"] - np.mean(np.abs(res))) < 1e-6 * m["mae"]
    assert abs(m["rmse"] - math.sqrt(m["mse"])) < 1e-9 * m["rmse"]


def test_weibull_fit_satisfies_score_equations(spark, mid_dir, store_rows):
    params = {r["term"]: r["value"] for r in stores.fit_weibull_survival(spark, mid_dir).collect()}
    rows = complete(store_rows).dropna(subset=["closed"])
    rows = rows[rows["closed"].isin([0.0, 1.0])]
    x, t, d = rows[STORE_FEATURES].to_numpy(), rows["lifetime_days"].to_numpy(), rows["closed"].to_numpy()
    beta = np.array([params[c] for c in STORE_FEATURES])
    z = (np.log(t) - x @ beta - params["intercept"]) / params["scale"]
    ez = np.exp(z)
    assert abs(np.mean(ez - d)) < 1e-4
    assert abs(np.mean(d + (d - ez) * z)) < 1e-4
    scale = np.abs(x).mean(0)
    assert np.all(np.abs(((ez - d)[:, None] * x).mean(0)) < 1e-4 * scale)


def test_logistic_gradient_on_store_rows(spark, mid_dir, store_rows):
    got = {r["term"]: r["coefficient"] for r in stores.fit_logistic_no_intercept(spark, mid_dir).collect()}
    rows = complete(store_rows, ("closed",))
    rows = rows[rows["closed"].isin([0.0, 1.0])]
    x, y = rows[STORE_FEATURES].to_numpy(), rows["closed"].to_numpy()
    p = 1 / (1 + np.exp(-(x @ np.array([got[c] for c in STORE_FEATURES]))))
    grad = ((y - p)[:, None] * x).mean(0)
    assert np.all(np.abs(grad) < 1e-4 * np.abs(x).mean(0))


def test_noise_columns_and_split_laws(spark, mid_dir):
    noise = stores.add_noise_columns(spark, mid_dir).toPandas()
    z = noise[[f"noise_{i}" for i in range(1, 15)]].to_numpy()
    n = len(z)
    assert np.all(np.abs(z.mean(0)) < 5 / math.sqrt(n))
    assert np.all(np.abs(z.std(0) - 1) < 0.05)
    corr = np.corrcoef(z.T)[np.triu_indices(14, 1)]
    assert np.all(np.abs(corr) < 5 / math.sqrt(n))
    again = stores.add_noise_columns(spark, mid_dir).toPandas()
    assert np.array_equal(np.sort(z, axis=0), np.sort(again[noise.columns[1:]].to_numpy(), axis=0))
    split = stores.keyed_split(spark, mid_dir).toPandas()
    per_store = split.groupby("store_id")["split"].nunique()
    assert (per_store == 1).all()


def test_unit_norm_and_district_index(spark, mid_dir, store_rows):
    scaled = stores.unit_norm_columns(spark, mid_dir).toPandas()
    assert np.allclose((scaled[STORE_FEATURES] ** 2).sum(0), 1.0)
    index = stores.index_district_labels(spark, mid_dir).toPandas()
    counts = store_rows["district"].dropna().value_counts()
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    want = {d: float(i) for i, (d, _) in enumerate(order)}
    assert dict(zip(index["district"], index["district_index"])) == want


def test_kmeans_laws_on_store_rows(spark, mid_dir):
    assigned = stores.fit_kmeans(spark, mid_dir).toPandas()
    summary = stores.cluster_cost_summary(spark, mid_dir).toPandas().sort_values("cluster")
    assert summary["n_rows"].sum() == len(assigned)
    assert (summary["n_rows"] > 0).all()
    firsts = [c[0] for c in summary["center"]]
    assert firsts == sorted(firsts)
    assert abs(summary["cost"].sum() - assigned["distance"].sum()) < 1e-6 * summary["cost"].sum()


def test_gap_quantiles_and_monthly_estimates_are_close(spark, mid_dir):
    seq_gaps = purchases.purchase_states(spark, mid_dir).join(
        purchases.purchase_steps(spark, mid_dir).select("txn_id", "gap_days"), "txn_id").toPandas()
    approx = purchases.gap_quantiles_approx(spark, mid_dir).toPandas().set_index("state")
    for state, grp in seq_gaps.groupby("state"):
        gaps = np.sort(grp["gap_days"].to_numpy())
        n = len(gaps)
        assert approx.loc[state, "n_pairs"] == n
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            lo = np.searchsorted(gaps, approx.loc[state, col], "left")
            hi = np.searchsorted(gaps, approx.loc[state, col], "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    months = purchases.approx_customers_per_month(spark, mid_dir).toPandas()
    cur = purchases.purchase_latest_versions(spark, mid_dir).where(F.col("txn_date").isNotNull()).toPandas()
    cur["month"] = cur["txn_date"].map(lambda d: d.replace(day=1))
    exact = cur.groupby("month")["customer_id"].nunique()
    for _, r in months.iterrows():
        assert abs(r["approx_customers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]


def test_approx_distinct_lines_within_bounds(spark, mid_dir):
    from tenure.plans import landing
    approx = landing.approx_distinct_lines_per_folder(spark, mid_dir).toPandas().set_index("folder")
    lines = spark.read.parquet(f"{mid_dir}/raw_lines.parquet").toPandas()
    lines["folder"] = lines["file_name"].str.split("/").str[0]
    for folder, grp in lines.groupby("folder"):
        exact = grp["line"].nunique()
        assert approx.loc[folder, "n_lines"] == len(grp)
        assert abs(approx.loc[folder, "approx_distinct"] - exact) <= 0.05 * exact
        assert approx.loc[folder, "approx_distinct"] <= 1.05 * len(grp)


def test_churn_survival_score_equations(spark, mid_dir):
    params = {r["term"]: r["value"] for r in purchases.customer_churn_survival(spark, mid_dir).collect()}
    rows = purchases.customer_purchase_lifetimes(spark, mid_dir).where("amount > 0").toPandas()
    x, t, d = np.log(rows["amount"].to_numpy()), rows["label"].to_numpy(), rows["censor"].to_numpy()
    z = (np.log(t) - params["intercept"] - params["log_amount"] * x) / params["scale"]
    ez = np.exp(z)
    assert abs(np.mean(ez - d)) < 1e-4 and abs(np.mean(d + (d - ez) * z)) < 1e-4


def test_poisson_hourly_score_equations(spark, mid_dir):
    from tenure.plans import modeling
    from tenure.sources import landing as L
    coef = {r["term"]: r["coefficient"] for r in modeling.glm_poisson_hourly(spark, mid_dir).collect()}
    rows = modeling.hourly_rows(spark.read.parquet(f"{mid_dir}/raw_lines.parquet")).toPandas()
    x = rows[L.HOURLY_FEATURES].to_numpy(dtype=float)
    y = rows["cnt"].to_numpy(dtype=float)
    mu = np.exp(coef["intercept"] + x @ np.array([coef[c] for c in L.HOURLY_FEATURES]))
    assert abs(np.sum(y - mu)) < 1e-4 * np.sum(y)
    assert np.all(np.abs((y - mu) @ x) < 1e-4 * np.abs(y @ x))


def test_elastic_net_optimality_on_store_rows(spark, mid_dir, store_rows):
    got = {r["term"]: r["coefficient"] for r in stores.fit_elastic_net(spark, mid_dir).collect()}
    rows = complete(store_rows)
    x, y = rows[STORE_FEATURES].to_numpy(), rows["lifetime_days"].to_numpy()
    xc, yc = x - x.mean(0), y - y.mean()
    cov, cxy, s = xc.T @ xc / len(y), xc.T @ yc / len(y), x.std(0)
    beta = np.array([got[c] for c in STORE_FEATURES])
    grad = -cxy + cov @ beta + 0.3 * 0.2 / y.std() * s ** 2 * beta
    scale = 0.3 * 0.8 * s
    for j in range(len(beta)):
        if beta[j] != 0:
            assert abs(grad[j] + scale[j] * np.sign(beta[j])) < 1e-3 * scale[j]
        else:
            assert abs(grad[j]) <= scale[j] * (1 + 1e-3)


def test_holdout_grid_and_family_sweep(spark, mid_dir, store_rows):
    grid = stores.linear_holdout_tuning(spark, mid_dir).toPandas()
    assert len(grid) == 24 and grid["is_best"].sum() == 1
    assert grid.loc[grid["is_best"], "rmse"].iloc[0] == grid["rmse"].min()
    sweep = stores.glm_family_sweep(spark, mid_dir).toPandas().set_index(["family", "link"])
    assert sweep.loc[("binomial", "identity"), "status"] == "unsupported"
    rows = complete(store_rows).dropna(subset=["closed"])
    rows = rows[rows["closed"].isin([0.0, 1.0])]
    x = np.c_[rows[STORE_FEATURES].to_numpy(), np.ones(len(rows))]
    y = rows["lifetime_days"].to_numpy()
    rss = float(np.sum((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2))
    assert abs(sweep.loc[("gaussian", "identity"), "deviance"] - rss) < 1e-6 * rss


def test_few_valued_slots_become_category_indices(spark, mid_dir, store_rows):
    got = stores.index_categorical_slots(spark, mid_dir).toPandas()
    want = store_rows.dropna(subset=STORE_FEATURES)[["store_id", *STORE_FEATURES]].copy()
    for c in STORE_FEATURES:
        values = sorted(want[c].unique(), key=lambda v: (v != 0, v))  # zero keeps index 0
        if len(values) <= 4:
            want[c] = want[c].map({v: float(i) for i, v in enumerate(values)})
    assert len(got) == len(want)
    assert sorted((i, *v) for i, v in zip(got["store_id"], got["indexed"])) == sorted(map(tuple, want.to_numpy().tolist()))


def test_scores_and_residuals_follow_the_coefficients(spark, mid_dir, store_rows):
    glm = {r["term"]: r["coefficient"] for r in stores.fit_gaussian_glm(spark, mid_dir).collect()}
    features = store_rows.dropna(subset=STORE_FEATURES)
    want = features[STORE_FEATURES].to_numpy() @ [glm[c] for c in STORE_FEATURES] + glm["intercept"]
    got = stores.score_stores(spark, mid_dir).toPandas()
    assert sorted(got["prediction"]) == pytest.approx(sorted(want), rel=1e-9)

    rows = complete(store_rows)
    x, y = np.c_[rows[STORE_FEATURES].to_numpy(), np.ones(len(rows))], rows["lifetime_days"].to_numpy()
    residuals = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    fit = stores.linear_fit_summary(spark, mid_dir).toPandas()
    assert sorted(fit["residual"]) == pytest.approx(sorted(residuals), abs=1e-5)
    assert fit["rmse"].unique() == pytest.approx([math.sqrt(np.mean(residuals**2))])
    assert fit["r2"].unique() == pytest.approx([1 - np.sum(residuals**2) / np.sum((y - y.mean())**2)])


def test_closure_tree_beats_the_most_common_class(spark, mid_dir, store_rows):
    got = stores.fit_tree_classifier(spark, mid_dir).toPandas()
    rows = complete(store_rows, ()).dropna(subset=["closed"])
    rows = rows[rows["closed"].isin([0.0, 1.0])]
    assert sorted(zip(got["store_id"], got["class"])) == sorted(zip(rows["store_id"], rows["closed"].map({1.0: "closed", 0.0: "open"})))
    assert set(got["predicted_class"]) <= {"closed", "open"}
    assert (got["class"] == got["predicted_class"]).mean() > got["class"].value_counts(normalize=True).max()
