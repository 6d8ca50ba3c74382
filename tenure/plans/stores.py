"""Store lifetime jobs over ``store_lifetimes``: features, fits, scores, reports.

Valid-row rules used throughout:

* *complete*: the eight features and lifetime_days non-null, lifetime_days > 0;
* *survival*: complete, closed non-null and 0 or 1 (1 = closure seen);
* *closure*: the eight features and closed non-null, closed 0 or 1.

Identical rows count once in every fit (a ``distinct`` over all columns).
"""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import clustering as K
from tenure.operators import features as FE
from tenure.operators import linear as LM
from tenure.operators import metrics as M
from tenure.operators import survival as SV
from tenure.operators import trees as T
from tenure.operators.features import STORE_FEATURES
from tenure.operators.reports import prediction_report
from tenure.operators.tuning import holdout_grid
from tenure.session import work_path
from tenure.sources.tables import query_view, read_table
from tenure.sources.writers import load_model, save_model

GLM_PENALTY = 0.3


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_lifetimes")


def complete_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with all features and a positive lifetime."""
    return (FE.complete_rows(df, STORE_FEATURES + ["lifetime_days"])
            .where(F.col("lifetime_days") > 0).distinct())


def survival_rows(df: DataFrame) -> DataFrame:
    """Complete rows with a closure flag of 0 or 1."""
    return complete_rows(df).where(F.col("closed").isin(0.0, 1.0))


def closure_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with all features and a closure flag of 0 or 1."""
    return (FE.complete_rows(df, STORE_FEATURES).where(F.col("closed").isin(0.0, 1.0))
            .distinct())


def _vectors(df: DataFrame, label: str | None = None) -> DataFrame:
    out = FE.assemble_vector(df, STORE_FEATURES)
    return out.withColumn("label", F.col(label).cast("double")) if label else out


def _glm(df: DataFrame, reg: float = GLM_PENALTY):
    return LM.fit_glm(_vectors(complete_rows(df), "lifetime_days"), reg=reg)


# ----------------------------------------------------------------------------- preparation

def register_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the store records as a view and select every column."""
    return query_view(stores(spark, data_dir), "store_lifetimes_view")


def assemble_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight features packed into an array per complete-feature row."""
    rows = FE.complete_rows(stores(spark, data_dir), STORE_FEATURES)
    return FE.assemble_array(rows, STORE_FEATURES).select(
        "store_id", "features", "lifetime_days", "closed")


def store_feature_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside by feature assembly because a feature is missing."""
    return stores(spark, data_dir).where(~FE.all_present(STORE_FEATURES))


def index_district_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """District index by descending row count, ties in binary string order."""
    named = stores(spark, data_dir).select("district").where(F.col("district").isNotNull())
    counts = named.groupBy("district").agg(F.count(F.lit(1)).alias("n_rows"))
    model = FE.index_labels(named, "district", "district_index")
    labels = model.labelsArray[0]
    index = spark.createDataFrame([(d, float(i)) for i, d in enumerate(labels)],
                                  "district string, district_index double")
    return counts.join(index, "district").select("district", "n_rows", "district_index")


def index_categorical_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature slots with at most four values recoded as category indices."""
    rows = _vectors(FE.complete_rows(stores(spark, data_dir), STORE_FEATURES))
    model = FE.index_categorical_slots(rows, 4, "features", "indexed")
    return FE.to_array(model.transform(rows), "indexed").select("store_id", "indexed")


def unit_norm_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature column divided by its root sum of squares."""
    rows = FE.complete_rows(stores(spark, data_dir), STORE_FEATURES)
    return FE.unit_norm_columns(rows, STORE_FEATURES).select("store_id", *STORE_FEATURES)


def add_noise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen repeatable standard normal columns per store row."""
    return FE.add_noise_columns(stores(spark, data_dir).select("store_id"), "store_id", 14, 42)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 train/test assignment by store id."""
    return FE.keyed_split(stores(spark, data_dir).select("store_id"), "store_id",
                          (0.7, 0.3), ("train", "test"), seed=42)


# ----------------------------------------------------------------------------- survival

def _aft(spark: SparkSession, data_dir: str):
    rows = _vectors(survival_rows(stores(spark, data_dir)), "lifetime_days") \
        .withColumn("censor", F.col("closed"))
    return rows, SV.fit_aft(rows)


def fit_weibull_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weibull AFT parameters of store lifetime (closures are events)."""
    _, model = _aft(spark, data_dir)
    return SV.aft_parameter_table(spark, model, STORE_FEATURES)


def survival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted lifetime and its 0.4 and 0.5 quantiles per valid store row."""
    rows, model = _aft(spark, data_dir)
    return SV.survival_quantiles(model, rows, [0.4, 0.5]).select("store_id", "prediction", "quantiles")


def survival_prediction_report(spark: SparkSession, data_dir: str, n: int = 12,
                               digits: int = 2) -> DataFrame:
    """The first ``n`` survival predictions by lifetime, rounded (half up)."""
    rows, model = _aft(spark, data_dir)
    scored = SV.survival_quantiles(model, rows, [0.4, 0.5]).select(
        "store_id", "lifetime_days", "closed", "prediction",
        F.get("quantiles", 0).alias("q40"), F.get("quantiles", 1).alias("q50"))
    return prediction_report(scored, ["store_id", "lifetime_days", "closed", "prediction", "q40", "q50"],
                             ["lifetime_days", "store_id"], n, digits,
                             rounded=["prediction", "q40", "q50"])


def open_store_closure_risk(spark: SparkSession, data_dir: str, horizon: float = 365.0) -> DataFrame:
    """Probability that each store still open closes within the horizon, from the Weibull model."""
    rows, model = _aft(spark, data_dir)
    risk = SV.closure_risk(F.col("lifetime_days"), F.col("prediction"), float(model.scale), horizon)
    return model.transform(rows.where(F.col("closed") == 0)).select(
        "store_id", "lifetime_days", "prediction", risk.alias("closure_risk"))


def store_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stores that survive past each age, from the records alone."""
    rows = stores(spark, data_dir).where(
        F.col("closed").isin(0.0, 1.0) & (F.col("lifetime_days") > 0)).distinct()
    return SV.survival_curve(rows, "lifetime_days", "closed")


def survival_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the Weibull model orders stores by lifetime, open stores censored."""
    rows, model = _aft(spark, data_dir)
    return SV.concordance(model.transform(rows), "lifetime_days", "closed")


# ----------------------------------------------------------------------------- Gaussian GLM

def fit_gaussian_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian identity-link coefficients with L2 penalty 0.3."""
    return LM.coefficient_table(spark, _glm(stores(spark, data_dir)), STORE_FEATURES)


def score_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted GLM applied to every row with complete features."""
    df = stores(spark, data_dir)
    model = _glm(df)
    rows = _vectors(FE.complete_rows(df, STORE_FEATURES))
    return model.transform(rows).select("store_id", "lifetime_days", "prediction")


def lifetime_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MSE, RMSE, MAE and R-squared of the GLM in one pass."""
    df = stores(spark, data_dir)
    model = _glm(df)
    scored = model.transform(_vectors(complete_rows(df), "lifetime_days"))
    return M.regression_metrics(scored)


def glm_deviance_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian deviance residual (label minus prediction) per complete row."""
    df = stores(spark, data_dir)
    model = _glm(df)
    scored = model.transform(_vectors(complete_rows(df), "lifetime_days"))
    return scored.select("store_id", (F.col("label") - F.col("prediction")).alias("residual"))


def glm_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised Gaussian GLM term table and fit statistics."""
    model = _glm(stores(spark, data_dir), reg=0.0)
    return LM.glm_summary_table(spark, model, STORE_FEATURES).drop("null_df")


def save_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the GLM, load it back and score every kept row with both."""
    rows = _vectors(complete_rows(stores(spark, data_dir)).where(F.col("closed").isNotNull()),
                    "lifetime_days")
    model = LM.fit_glm(rows, reg=GLM_PENALTY)
    path = save_model(model, work_path(spark, "glm-model"), overwrite=True)
    reloaded = load_model(GeneralizedLinearRegressionModel, path)
    first = model.transform(rows).select("store_id", "features", "prediction")
    again = reloaded.setPredictionCol("reloaded_prediction").transform(first)
    return again.select("store_id", "prediction", "reloaded_prediction")


def glm_family_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family/link sweep over one cached input, unsupported pairs reported."""
    rows = _vectors(survival_rows(stores(spark, data_dir))).cache()
    pairs = [("gaussian", "identity", "lifetime_days"), ("poisson", "log", "lifetime_days"),
             ("binomial", "logit", "closed"), ("binomial", "identity", "closed")]
    try:
        return LM.family_sweep(spark, rows, pairs)
    finally:
        rows.unpersist()


# ----------------------------------------------------------------------------- least squares

def _ols(df: DataFrame):
    rows = _vectors(complete_rows(df), "lifetime_days")
    return rows, LM.fit_linear(rows, reg=0.0, solver="normal")


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares coefficients with intercept."""
    _, model = _ols(stores(spark, data_dir))
    return LM.coefficient_table(spark, model, STORE_FEATURES)


def linear_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row residuals of the least-squares fit with its RMSE and R-squared."""
    rows, model = _ols(stores(spark, data_dir))
    s = model.summary
    return (model.transform(rows)
            .select("store_id", (F.col("label") - F.col("prediction")).alias("residual"),
                    F.lit(float(s.rootMeanSquaredError)).alias("rmse"),
                    F.lit(float(s.r2)).alias("r2")))


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients (penalty 0.3, L1 share 0.8), fitted to convergence."""
    rows = _vectors(complete_rows(stores(spark, data_dir)), "lifetime_days")
    model = LM.fit_linear(rows, reg=0.3, elastic_net=0.8, max_iter=1000, tol=1e-12, solver="normal")
    return LM.coefficient_table(spark, model, STORE_FEATURES)


#: Intercept, elastic-net mix, iterations and penalty of each setting.
HOLDOUT_GRID = [(fi, en, it, reg) for fi in (True, False) for en in (0.0, 0.5, 1.0) for it in (10, 100) for reg in (0.0, 0.3)]


def _holdout(spark: SparkSession, data_dir: str, seed: int):
    rows = FE.keyed_split(complete_rows(stores(spark, data_dir)), "store_id", (0.8, 0.2), ("train", "validation"), seed=seed)
    return holdout_grid(rows, STORE_FEATURES, "lifetime_days", HOLDOUT_GRID)


def linear_holdout_tuning(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Holdout tuning of least squares over intercept, mix, iterations and penalty."""
    return _holdout(spark, data_dir, seed)[0]


def linear_holdout_predictions(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Validation predictions of the best holdout setting."""
    return _holdout(spark, data_dir, seed)[1].select("store_id", "lifetime_days", "prediction")


# ----------------------------------------------------------------------------- logistic

def _logistic(df: DataFrame):
    rows = _vectors(closure_rows(df), "closed")
    return rows, LM.fit_logistic(rows, fit_intercept=False)


def fit_logistic_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood logistic coefficients of closure, no intercept."""
    _, model = _logistic(stores(spark, data_dir))
    return LM.coefficient_table(spark, model, STORE_FEATURES, with_intercept=False)


def _hard_scores(df: DataFrame):
    rows, model = _logistic(df)
    return LM.linear_score(rows, model, STORE_FEATURES, "_margin").withColumn(
        "prediction", F.when(F.col("_margin") > 0, 1.0).otherwise(0.0))


def classification_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample accuracy and error of hard logistic closure predictions."""
    return M.classification_error(_hard_scores(stores(spark, data_dir)))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of hard 0/1 logistic closure predictions."""
    return M.area_under_roc(_hard_scores(stores(spark, data_dir)))


def closure_auc_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: how well the closure model's scores rank closed stores above open ones."""
    rows, model = _logistic(stores(spark, data_dir))
    scored = LM.linear_score(rows, model, STORE_FEATURES, "score").select(
        "district", "score", F.col("closed").cast("long").alias("is_closed"), (1 - F.col("closed")).cast("long").alias("is_open"))
    return M.area_under_roc_by(scored, ["district"], "score", "is_closed", "is_open")


# ----------------------------------------------------------------------------- clustering

def _kmeans(spark: SparkSession, data_dir: str):
    rows = FE.complete_rows(stores(spark, data_dir), STORE_FEATURES).distinct().select(
        "store_id", *STORE_FEATURES)
    scaled = FE.assemble_array(FE.standardise_columns(rows, STORE_FEATURES), STORE_FEATURES)
    model = K.fit_kmeans(FE.to_vector(scaled, "features", "vec"), features="vec")
    centres = K.ordered_centres(model)
    return K.assign_nearest(scaled, centres), centres


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of standardised store features; nearest-centre assignment."""
    assigned, _ = _kmeans(spark, data_dir)
    return assigned.select("store_id", "cluster", "distance")


def cluster_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cluster size, centre and within-cluster squared distance."""
    assigned, centres = _kmeans(spark, data_dir)
    return K.cluster_summary(spark, assigned, centres)


# ----------------------------------------------------------------------------- trees

def _tree(spark: SparkSession, data_dir: str):
    rows = _vectors(complete_rows(stores(spark, data_dir)), "lifetime_days")
    return rows, T.tree_regressor_pipeline(4, 5, 32).fit(rows)


def fit_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance tree of lifetime (depth 5, 32 bins, slots of <= 4 values categorical)."""
    rows, model = _tree(spark, data_dir)
    return model.transform(rows).select("store_id", "lifetime_days", "prediction")


def tree_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted lifetime tree as a table of nodes."""
    _, model = _tree(spark, data_dir)
    return T.node_table(spark, model.stages[-1], STORE_FEATURES)


def fit_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree of closure (depth 5, 32 bins) with decoded class names."""
    rows = _vectors(closure_rows(stores(spark, data_dir))).withColumn(
        "class", F.when(F.col("closed") == 1, "closed").otherwise("open"))
    model = T.tree_classifier_pipeline("class", 3, 5, 32).fit(rows)
    scored = T.decode_predictions(model.transform(rows), model.stages[0].labelsArray[0])
    return scored.select("store_id", "class", "predicted_class")


# ----------------------------------------------------------------------------- feature selection

def lasso_aic_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso penalty chosen by AIC with fourteen noise controls on unit-norm columns."""
    rows = (FE.complete_rows(stores(spark, data_dir), STORE_FEATURES + ["lifetime_days"])
            .distinct())
    noisy = FE.add_noise_columns(rows, "store_id", 14, 42)
    cols = STORE_FEATURES + [f"noise_{j}" for j in range(1, 15)]
    scaled = FE.unit_norm_columns(noisy, cols)
    return LM.lasso_aic_path(spark, scaled, cols, label="lifetime_days")



# ----------------------------------------------------------------------------- reference SQL

_FEATURE_LIST = ", ".join(STORE_FEATURES)
_ALL_FEATURES_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in STORE_FEATURES)


def _keyed_uniform_sql(key: str, seed: str) -> str:
    return f"((CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0)"


REGISTER_VIEW_QUERY_SQL = "SELECT * FROM store_lifetimes"

ASSEMBLE_STORE_FEATURES_SQL = f"""
SELECT store_id, [{_FEATURE_LIST}] AS features, lifetime_days, closed
FROM store_lifetimes WHERE {_ALL_FEATURES_PRESENT}
"""

STORE_FEATURE_QUARANTINE_SQL = f"SELECT * FROM store_lifetimes WHERE NOT ({_ALL_FEATURES_PRESENT})"

UNIT_NORM_COLUMNS_SQL = f"""
WITH rows AS (SELECT * FROM store_lifetimes WHERE {_ALL_FEATURES_PRESENT}),
norms AS (SELECT {", ".join(f"sqrt(sum({c} * {c})) AS n_{c}" for c in STORE_FEATURES)} FROM rows)
SELECT store_id, {", ".join(f"CASE WHEN n_{c} = 0 THEN 0.0 ELSE {c} / n_{c} END AS {c}" for c in STORE_FEATURES)}
FROM rows CROSS JOIN norms
"""

INDEX_DISTRICT_LABELS_SQL = """
SELECT district, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, district) - 1 AS DOUBLE) AS district_index
FROM store_lifetimes WHERE district IS NOT NULL GROUP BY district
"""

KEYED_SPLIT_SQL = f"""
SELECT store_id, CASE WHEN {_keyed_uniform_sql("store_id", "42")} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM store_lifetimes
"""

ADD_NOISE_COLUMNS_SQL = "SELECT store_id, " + ", ".join(
    f"sqrt(-2.0 * ln({_keyed_uniform_sql('store_id', f'42:{j}:radius')})) * "
    f"cos(2.0 * pi() * {_keyed_uniform_sql('store_id', f'42:{j}:angle')}) AS noise_{j}"
    for j in range(1, 15)) + " FROM store_lifetimes"

STORE_SURVIVAL_CURVE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM store_lifetimes WHERE lifetime_days > 0 AND closed IN (0, 1)),
ages AS (SELECT lifetime_days, count(*) AS n, CAST(count(*) FILTER (WHERE closed = 1) AS BIGINT) AS n_closed FROM rows GROUP BY 1),
risk AS (SELECT lifetime_days, CAST(sum(n) OVER (ORDER BY lifetime_days DESC) AS BIGINT) AS n_at_risk, n_closed FROM ages)
SELECT lifetime_days, n_at_risk, n_closed, product(1 - n_closed / n_at_risk) OVER (ORDER BY lifetime_days) AS survival
FROM risk WHERE n_closed > 0
"""
