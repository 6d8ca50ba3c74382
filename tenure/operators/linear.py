"""Linear, generalized linear and logistic models with their reports.

Fits are Spark ML estimators: Gaussian identity-link fits solve the normal
equations from one distributed pass (the Gram matrix is features x features),
other families use IRLS or L-BFGS, each iteration one aggregation.  Only
coefficient-sized results reach the driver; per-row outputs (residuals,
scores) are DataFrame expressions over the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_glm(df: DataFrame, family: str = "gaussian", link: str = "identity",
            reg: float = 0.3, max_iter: int = 25, label: str = "label",
            features: str = "features", fit_intercept: bool = True):
    """Generalized linear model.  The L2 penalty is on the standardised scale."""
    return GeneralizedLinearRegression(family=family, link=link, regParam=reg, maxIter=max_iter,
                                       labelCol=label, featuresCol=features,
                                       fitIntercept=fit_intercept).fit(df)


def fit_linear(df: DataFrame, fit_intercept: bool = True, reg: float = 0.0,
               elastic_net: float = 0.0, max_iter: int = 100, tol: float = 1e-6,
               standardization: bool = True, label: str = "label", features: str = "features",
               solver: str = "auto"):
    """Least squares with optional elastic-net penalty."""
    return LinearRegression(fitIntercept=fit_intercept, regParam=reg, elasticNetParam=elastic_net,
                            maxIter=max_iter, tol=tol, standardization=standardization,
                            labelCol=label, featuresCol=features, solver=solver).fit(df)


def fit_logistic(df: DataFrame, fit_intercept: bool = False, reg: float = 0.0,
                 max_iter: int = 200, tol: float = 1e-10, label: str = "label",
                 features: str = "features"):
    """Binary logistic regression by L-BFGS; no intercept and no penalty by default."""
    return LogisticRegression(fitIntercept=fit_intercept, regParam=reg, maxIter=max_iter, tol=tol,
                              family="binomial", standardization=True,
                              labelCol=label, featuresCol=features).fit(df)


def coefficient_table(spark: SparkSession, model, names: Sequence[str],
                      with_intercept: bool = True, value_name: str = "coefficient") -> DataFrame:
    """One row per term: feature names, then the intercept."""
    coefs = model.coefficients.toArray()
    rows = [(n, float(v) + 0.0) for n, v in zip(names, coefs)]
    if with_intercept:
        rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, f"term string, {value_name} double")


def linear_score(df: DataFrame, model, names: Sequence[str], output: str = "prediction"):
    """``intercept + sum(coefficient * column)`` as a column expression over named columns."""
    expr = F.lit(float(getattr(model, "intercept", 0.0)))
    for n, v in zip(names, model.coefficients.toArray()):
        expr = expr + F.lit(float(v)) * F.col(n)
    return df.withColumn(output, expr)


def glm_summary_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """Term table (intercept last) with fit statistics repeated on every row."""
    s = model.summary
    terms = list(names) + (["intercept"] if model.getFitIntercept() else [])
    coefs = [float(v) for v in model.coefficients.toArray()]
    if model.getFitIntercept():
        coefs.append(float(model.intercept))
    try:
        se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    except UnsupportedOperationException:  # a penalised fit has no standard errors
        se = tv = pv = [None] * len(terms)
    rows = [(t, c, _f(e), _f(tt), _f(p), float(s.dispersion), float(s.nullDeviance),
             float(s.deviance), int(s.residualDegreeOfFreedom), float(s.aic),
             int(s.residualDegreeOfFreedomNull))
            for t, c, e, tt, p in zip(terms, coefs, se, tv, pv)]
    return spark.createDataFrame(
        rows, "term string, coefficient double, std_error double, t_value double, "
              "p_value double, dispersion double, null_deviance double, "
              "residual_deviance double, residual_df bigint, aic double, null_df bigint")


def _f(v):
    return None if v is None else float(v)


#: Links that Spark's generalized linear regression fits for each family.
GLM_LINKS = {
    "gaussian": ("identity", "log", "inverse"), "binomial": ("logit", "probit", "cloglog"),
    "poisson": ("log", "identity", "sqrt"), "gamma": ("inverse", "identity", "log"),
}


def family_sweep(spark: SparkSession, df: DataFrame, pairs: Sequence[tuple[str, str, str]],
                 features: str = "features") -> DataFrame:
    """Fit one unpenalised GLM per (family, link, label column) over one input.

    Unsupported pairs are reported with status 'unsupported' and null
    statistics; a fit that fails for its data fails the sweep.
    """
    rows = []
    for family, link, label in pairs:
        if link not in GLM_LINKS.get(family, ()):
            rows.append((family, link, "unsupported", None, None))
            continue
        model = fit_glm(df, family, link, reg=0.0, label=label, features=features)
        rows.append((family, link, "ok", float(model.summary.aic), float(model.summary.deviance)))
    return spark.createDataFrame(
        rows, "family string, link string, status string, aic double, deviance double")


def centred_gram(df: DataFrame, cols: Sequence[str], label: str):
    """Sufficient statistics of least squares from vectorized distributed passes.

    Returns n, the column means, the centred cross-product matrix of the
    columns, their centred cross-products with the label, and the label's
    centred sum of squares.  ``Summarizer`` gives counts, means and variances
    and ``Correlation`` the Pearson matrix, each a tree aggregation over
    feature vectors; cross-products are correlation * sd_i * sd_j * (n - 1).
    The result is features-by-features, independent of the row count.
    """
    names = list(cols) + [label]
    vectors = VectorAssembler(inputCols=names, outputCol="_v").transform(
        df.select(*[F.col(c).cast("double") for c in names])).select("_v")
    stats = vectors.select(Summarizer.metrics("count", "mean", "variance")
                           .summary(F.col("_v")).alias("s")).first()["s"]
    n = int(stats["count"])
    means = stats["mean"].toArray()
    sd = np.sqrt(stats["variance"].toArray())
    corr = Correlation.corr(vectors, "_v").first()[0].toArray()
    corr = np.where(np.isfinite(corr), corr, 0.0)
    full = corr * np.outer(sd, sd) * (n - 1)
    p = len(cols)
    return n, means, full[:p, :p], full[:p, p], full[p, p]


def lasso_coordinate_descent(gram: np.ndarray, corr: np.ndarray, alpha: float,
                             start: np.ndarray | None = None, tol: float = 1e-12,
                             max_sweeps: int = 100000) -> np.ndarray:
    """Minimise 0.5 b'Gb - c'b + alpha |b|_1 by cyclic coordinate descent.

    With G = X'X / n and c = X'y / n over centred columns this is the lasso
    (1/2n) RSS + alpha * sum |b| with a free intercept.  Stops when no
    coefficient moves by more than ``tol`` relative to the largest one.
    """
    beta = np.zeros(len(corr)) if start is None else start.copy()
    for _ in range(max_sweeps):
        moved = 0.0
        for j in range(len(corr)):
            if gram[j, j] <= 0:
                continue
            rho = corr[j] - gram[j] @ beta + gram[j, j] * beta[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / gram[j, j]
            moved = max(moved, abs(new - beta[j]))
            beta[j] = new
        if moved <= tol * max(1.0, float(np.max(np.abs(beta)))):
            break
    return beta


@dataclass
class Moments:
    """Counts, sums and cross-products of some rows' features and label (last), measured from a common centre."""

    centre: np.ndarray
    n: int
    sums: np.ndarray
    products: np.ndarray

    def fit_elastic_net(self, fit_intercept: bool, reg: float, elastic_net: float, max_iter: int) -> tuple[np.ndarray, float]:
        """Coefficients and intercept as Spark's ``LinearRegression`` defines them, with features and label scaled.

        Without an L1 part the normal equations give them; with one, ``max_iter`` sweeps of coordinate descent.
        """
        spread = np.sqrt(np.maximum(np.diag(self.products) / self.n - (self.sums / self.n) ** 2, 0))
        if fit_intercept:
            second = self.products / self.n - np.outer(self.sums, self.sums) / self.n**2
        else:
            shifted = np.outer(self.sums, self.centre)
            second = (self.products + shifted + shifted.T) / self.n + np.outer(self.centre, self.centre)
        scale = np.where(spread > 0, spread, 1.0)
        scaled, penalty = second / np.outer(scale, scale), reg / scale[-1]
        gram, corr = scaled[:-1, :-1] + np.eye(len(scale) - 1) * penalty * (1 - elastic_net), scaled[:-1, -1]
        beta = (lasso_coordinate_descent(gram, corr, penalty * elastic_net, max_sweeps=max_iter) if penalty * elastic_net
                else np.linalg.lstsq(gram, corr, rcond=None)[0])
        beta = np.where(spread[:-1] > 0, beta * scale[-1] / scale[:-1], 0.0)
        means = self.centre + self.sums / self.n
        return beta, float(means[-1] - means[:-1] @ beta) if fit_intercept else 0.0

    def rmse(self, beta: np.ndarray, intercept: float) -> float:
        """Root mean squared error of a linear model on these rows."""
        weights = np.append(-beta, 1.0)
        shift = float(self.centre @ weights) - intercept
        squares = weights @ self.products @ weights + 2 * shift * float(self.sums @ weights) + self.n * shift**2
        return math.sqrt(max(float(squares), 0.0) / self.n)


def moments_by(df: DataFrame, group: str, cols: Sequence[str], label: str) -> dict[str, Moments]:
    """The moments of each group of rows, in two passes: common means first, then products around them."""
    names = [*cols, label]
    centre = np.array([float(v or 0.0) for v in df.agg(*[F.avg(c) for c in names]).first()])
    moved = df.select(group, *[(F.col(c) - float(m)).alias(f"_{i}") for i, (c, m) in enumerate(zip(names, centre))])
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    rows = moved.groupBy(group).agg(F.count(F.lit(1)), *[F.sum(f"_{i}") for i in range(len(names))],
                                    *[F.sum(F.col(f"_{i}") * F.col(f"_{j}")) for i, j in pairs]).collect()
    out = {}
    for name, n, *values in rows:
        products = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, values[len(names):]):
            products[i, j] = products[j, i] = value
        out[name] = Moments(centre, n, np.array(values[:len(names)]), products)
    return out


def lasso_path(df: DataFrame, cols: Sequence[str], label: str = "label", n_alphas: int = 30,
               ratio: float = 1e-3):
    """Exact lasso solutions over a geometric penalty grid from one Gram matrix.

    The grid runs from alpha_max (the smallest penalty that zeroes every
    coefficient, max_j |sum (x_j - mean x_j)(y - mean y)| / n) down to
    alpha_max * ratio.  Each solution minimises (1/2n) RSS + alpha * sum |beta|
    with an intercept and no extra scaling, warm-started from the previous
    penalty.  Returns n, the least-squares RSS, and a list of
    (alpha, coefficients, intercept, rss).
    """
    n, means, sxx, sxy, syy = centred_gram(df, cols, label)
    gram, corr = sxx / n, sxy / n
    alpha_max = float(np.max(np.abs(corr)))
    alphas = [alpha_max * ratio ** (i / (n_alphas - 1)) for i in range(n_alphas)]

    def rss(beta):
        return float(syy - 2 * beta @ sxy + beta @ sxx @ beta)

    ols = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    path, beta = [], None
    for a in alphas:
        beta = lasso_coordinate_descent(gram, corr, a, beta)
        intercept = float(means[-1] - means[:-1] @ beta)
        path.append((a, beta.copy(), intercept, max(rss(beta), 0.0)))
    return n, max(rss(ols), 0.0), path


def lasso_aic_path(spark: SparkSession, df: DataFrame, cols: Sequence[str], label: str = "label",
                   n_alphas: int = 30, ratio: float = 1e-3) -> DataFrame:
    """Lasso penalties scored by the Akaike criterion; the lowest AIC is marked best.

    AIC = n ln(2 pi s2) + RSS / s2 + 2 * n_nonzero, with s2 = RSS_ols / (n - p - 1)
    the residual variance of the unpenalised least-squares fit.  The data is
    read twice (means, then centred cross-products); every penalty is then
    solved on the features-by-features summary, so the cost does not grow with
    the grid.  Ties in AIC prefer the larger penalty.
    """
    data = df.select(*cols, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, rss_ols, path = lasso_path(data, cols, label, n_alphas, ratio)
    finally:
        data.unpersist()
    s2 = rss_ols / (n - len(cols) - 1)
    results = []
    for a, beta, _, rss in path:
        nz = int(np.count_nonzero(beta))
        results.append((a, nz, rss, n * math.log(2 * math.pi * s2) + rss / s2 + 2 * nz))
    best = min(results, key=lambda r: (r[3], -r[0]))
    rows = [(a, nz, rss, aic, a == best[0]) for a, nz, rss, aic in results]
    return spark.createDataFrame(
        rows, "alpha double, n_nonzero int, rss double, aic double, is_best boolean")
