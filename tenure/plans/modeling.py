"""Model jobs over landing records: survival, GLM, logistic, tree and k-means jobs.

Records are parsed from ``raw_lines`` with the landing parsers, split with
keyed uniforms (repeatable on any cluster layout) and fitted with Spark ML.
Jobs that write results take their output folder as an argument; the
``(spark, data_dir)`` entry points pick a fresh folder under the checkpoint
root.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    AFTSurvivalRegressionModel, DecisionTreeRegressor, GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import clustering as K
from tenure.operators import features as FE
from tenure.operators import linear as LM
from tenure.operators import metrics as M
from tenure.operators import survival as SV
from tenure.operators import trees as T
from tenure.operators import tuning as TU
from tenure.operators.reports import prediction_report
from tenure.session import work_path
from tenure.sources import landing as L
from tenure.sources.files import load_lines
from tenure.sources.tables import read_table
from tenure.sources.writers import load_model, save_model, write_records_csv

SURVIVAL_FEATURES = [f"f{i}" for i in range(1, 9)]
LIBSVM_FEATURES = [f"x{i}" for i in range(1, 13)]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def _survival_records(lines: DataFrame) -> DataFrame:
    parsed = L.parse_survival_lines(lines)
    return L.accepted(parsed, ["line_id", "label", "censor", "features"]).withColumn(
        "features", array_to_vector("features"))


# ----------------------------------------------------------------------------- lifetime workflow

def run_lifetime_workflow(spark: SparkSession, lines_path: str, output_path: str,
                          seed: int = 42, lines_format: str = "parquet") -> DataFrame:
    """Fit survival, tree and GLM models on 70% of survival records and compare them.

    Writes to ``output_path``: ``quarantine`` (rejected record lines),
    ``models/<name>`` (each fitted model, reloaded for scoring),
    ``predictions`` (CSV part files of test predictions keyed by line_id) and
    ``reload_check`` (per model, test rows where the reloaded model's
    prediction differs from the fitted one's; zero when saving is faithful).
    The target is the label whether censored or not; censored lifetimes bias
    every model's error in the same direction.
    """
    lines = load_lines(spark, lines_path, lines_format)
    parsed = L.parse_survival_lines(lines)
    L.rejected(parsed).write.mode("errorifexists").parquet(f"{output_path}/quarantine")
    records = FE.keyed_split(
        L.accepted(parsed, ["line_id", "label", "censor", "features"])
        .withColumn("features", array_to_vector("features")),
        "line_id", (0.7, 0.3), ("train", "test"), seed=seed).cache()
    train = records.where(F.col("split") == "train")
    test = records.where(F.col("split") == "test")
    fitted = {
        "survival": (SV.fit_aft(train), AFTSurvivalRegressionModel),
        "tree": (T.fit_tree_regressor(train, records, 4, 5, 32), PipelineModel),
        "glm": (LM.fit_glm(train, reg=0.3, max_iter=10), GeneralizedLinearRegressionModel),
    }
    scored, checks = {}, []
    for name, (model, cls) in fitted.items():
        path = save_model(model, f"{output_path}/models/{name}")
        scored[name] = load_model(cls, path).transform(test).select(
            "line_id", "label", "censor", "prediction", F.lit(name).alias("model"))
        original = model.transform(test).select("line_id", F.col("prediction").alias("_original"))
        checks.append(scored[name].join(original, "line_id")
                      .agg(F.lit(name).alias("model"),
                           F.sum(F.when(F.col("prediction") != F.col("_original"), 1).otherwise(0))
                           .cast("bigint").alias("mismatches")))
    union = scored["survival"].unionByName(scored["tree"]).unionByName(scored["glm"])
    write_records_csv(union, f"{output_path}/predictions")
    checks[0].unionByName(checks[1]).unionByName(checks[2]).write.parquet(
        f"{output_path}/reload_check")
    result = TU.compare_models(scored)
    records.unpersist()
    return result


def lifetime_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime workflow over the landed survival records."""
    return run_lifetime_workflow(spark, f"{data_dir.rstrip('/')}/raw_lines.parquet",
                                 work_path(spark, "lifetime-workflow"))


# ----------------------------------------------------------------------------- survival tuning

CV_GRID = [(it, tol) for it in (100, 500, 1000) for tol in (1e-2, 1e-6)]


def survival_cv(spark: SparkSession, records: DataFrame, model_path: str, k: int = 3,
                seed: int = 7):
    """3-fold keyed cross-validation of the Weibull model over iterations and tolerance.

    Returns the grid table and the best setting refitted on all records
    (saved to ``model_path``).  Ties prefer fewer iterations, then the larger
    tolerance.
    """
    folded = FE.keyed_folds(records, "line_id", k, seed)
    means = TU.kfold_grid(spark, folded, lambda it, tol: SV.aft_estimator(it, tol), CV_GRID,
                          k=k)
    best = min(means, key=lambda r: (r[1], r[0][0], -r[0][1]))
    table = spark.createDataFrame(
        [(it, tol, rmse, (it, tol) == best[0]) for (it, tol), rmse in means],
        "max_iter int, tol double, mean_rmse double, is_best boolean")
    model = SV.fit_aft(records, max_iter=best[0][0], tol=best[0][1])
    save_model(model, model_path)
    return table, model


def survival_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated grid of the survival model; the best one is saved."""
    table, _ = survival_cv(spark, _survival_records(_lines(spark, data_dir)),
                           work_path(spark, "survival-cv-model"))
    return table


def first_predictions(scored: DataFrame, n: int = 12, digits: int = 2) -> DataFrame:
    """The ``n`` rows with the smallest label (ties by line_id), rounded."""
    return prediction_report(scored, ["line_id", "label", "censor", "prediction"],
                             ["label", "line_id"], n, digits, rounded=["prediction"])


def survival_quantile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted lifetime with its 0.3, 0.6 and 0.1 quantiles for each valid record."""
    records = _survival_records(_lines(spark, data_dir))
    model = SV.fit_aft(records)
    return SV.survival_quantiles(model, records, [0.3, 0.6, 0.1]).select(
        "line_id", "label", "censor", "prediction", "quantiles")


# ----------------------------------------------------------------------------- sparse-vector GLM

def _libsvm(lines: DataFrame, seed: int = 42) -> DataFrame:
    parsed = L.accepted(L.parse_libsvm_lines(lines), ["line_id", "label", "features"])
    return FE.keyed_split(parsed.withColumn("features", array_to_vector("features")),
                          "line_id", (0.7, 0.3), ("train", "test"), seed=seed)


def glm_fit_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian GLM (L2 0.3, 10 iterations) on 70% of sparse vectors; fit and test statistics."""
    rows = _libsvm(_lines(spark, data_dir)).cache()
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    model = LM.fit_glm(train, reg=0.3, max_iter=10)
    s = model.summary
    metrics = M.regression_metrics(model.transform(test))
    fit = spark.createDataFrame(
        [(int(s.numInstances), float(s.dispersion), float(s.nullDeviance),
          float(s.deviance), float(s.aic))],
        "n_train bigint, dispersion double, null_deviance double, residual_deviance double, "
        "aic double")
    return fit.crossJoin(metrics).select(
        "n_train", F.col("n").alias("n_test"), "dispersion", "null_deviance",
        "residual_deviance", "aic", "mse", "rmse", "mae", "r2")


def glm_libsvm_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term table (coefficient, standard error, t and p value) of the sparse-vector GLM."""
    train = _libsvm(_lines(spark, data_dir)).where(F.col("split") == "train").persist()
    try:
        return LM.glm_summary_table(spark, LM.fit_glm(train, reg=0.3, max_iter=10), LIBSVM_FEATURES)
    finally:
        train.unpersist()


def glm_libsvm_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviance residual per training row of the sparse-vector GLM."""
    train = _libsvm(_lines(spark, data_dir)).where(F.col("split") == "train").persist()
    try:
        model = LM.fit_glm(train, reg=0.3, max_iter=10)
    finally:
        train.unpersist()
    return model.transform(train).select(
        "line_id", (F.col("label") - F.col("prediction")).alias("residual"))


def run_opening_glm(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Fit the penalised Gaussian model of log lifetime on opening records and return its terms with fit statistics.

    Writes to ``output_path``: ``model``, and ``predictions`` of every valid line with its line_id.
    """
    records = L.accepted(L.parse_opening_lines(lines), ["line_id", "label", "features"]).withColumn(
        "features", array_to_vector("features")).persist()
    try:
        model = LM.fit_glm(records, reg=0.3)
        terms = LM.glm_summary_table(spark, model, SURVIVAL_FEATURES).withColumn("n", F.lit(int(model.summary.numInstances)).cast("bigint"))
        save_model(model, f"{output_path}/model")
        model.transform(records).select("line_id", "label", "prediction").write.mode("overwrite").parquet(f"{output_path}/predictions")
    finally:
        records.unpersist()
    return terms.select("term", "coefficient", "n", "null_deviance", "null_df", "residual_deviance", "residual_df", "dispersion", "aic")


def opening_glm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms and fit statistics of the opening-data model, with its model and predictions saved."""
    return run_opening_glm(spark, _lines(spark, data_dir), work_path(spark, "opening-glm"))


def run_lifetime_forecast(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Learn lifetimes from the survival records and forecast those of the opening stores, with three quantiles.

    Writes to ``output_path``: ``model``, ``forecasts`` by line_id, made by the saved model, and ``calibration``: for each
    quantile the share of stores whose actual lifetime is at most it, which is near the quantile's own share if the
    forecasts hold.  The stores' labels are logarithms of their lifetimes and take no part in the fit.
    """
    records = _survival_records(lines).persist()
    try:
        path = save_model(SV.fit_aft(records), f"{output_path}/model")
    finally:
        records.unpersist()
    stores = L.accepted(L.parse_opening_lines(lines), ["line_id", "code", "label", "features"]).withColumn(
        "features", array_to_vector("features"))
    quantiles = {"q10": 0.1, "q30": 0.3, "q60": 0.6}
    scored = SV.survival_quantiles(load_model(AFTSurvivalRegressionModel, path), stores, list(quantiles.values()))
    scored.select("line_id", "code", "label", "prediction", *[F.get("quantiles", F.lit(k)).alias(q) for k, q in enumerate(quantiles)]
                  ).write.parquet(f"{output_path}/forecasts")
    forecasts = spark.read.parquet(f"{output_path}/forecasts")
    forecasts.agg(F.count(F.lit(1)).alias("n"), *[F.avg((F.col("label") <= F.ln(q)).cast("double")).alias(q) for q in quantiles]
                  ).write.parquet(f"{output_path}/calibration")
    return forecasts


def opening_lifetime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast lifetime and its 0.1, 0.3 and 0.6 quantiles for every opening store."""
    return run_lifetime_forecast(spark, _lines(spark, data_dir), work_path(spark, "lifetime-forecast"))


# ----------------------------------------------------------------------------- token logistic

def token_vectors(lines: DataFrame) -> DataFrame:
    """Token records as fixed-width vectors: hashed features padded with zeros to the widest."""
    tokens = L.accepted(L.parse_token_lines(lines), ["line_id", "label", "features"])
    width = tokens.agg(F.max(F.size("features")).alias("w"))
    padded = tokens.crossJoin(F.broadcast(width)).withColumn(
        "features", F.concat("features", F.array_repeat(F.lit(0.0), F.col("w") - F.size("features"))))
    return padded.select("line_id", F.col("label").cast("double").alias("label"),
                         array_to_vector("features").alias("features"))


def _token_model(spark: SparkSession, data_dir: str, seed: int = 11):
    rows = FE.keyed_split(token_vectors(_lines(spark, data_dir)), "line_id", (0.8, 0.2),
                          ("train", "test"), seed=seed).cache()
    model = LM.fit_logistic(rows.where(F.col("split") == "train"), fit_intercept=False)
    return rows, model


def token_logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of hashed tokens: test AUC of hard predictions, checked after reload."""
    rows, model = _token_model(spark, data_dir)
    test = rows.where(F.col("split") == "test")
    path = save_model(model, work_path(spark, "token-logistic"))
    reloaded = load_model(LogisticRegressionModel, path)
    scored = model.transform(test).select("line_id", "label", "features", "prediction")
    again = reloaded.setPredictionCol("reloaded").transform(scored)
    auc = M.area_under_roc(scored)
    checks = again.agg(F.count(F.lit(1)).alias("n_test"),
                       F.bool_and(F.col("prediction") == F.col("reloaded")).alias("reload_identical"))
    n_train = rows.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.crossJoin(checks).crossJoin(auc).select(
        "n_train", "n_test", "n_pos", "n_neg", "auc", "reload_identical")


def top_token_weights(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest signed token weights with 1-based feature positions."""
    _, model = _token_model(spark, data_dir)
    weights = [(i + 1, float(w)) for i, w in enumerate(model.coefficients.toArray())]
    table = spark.createDataFrame(weights, "feature int, weight double")
    return table.orderBy(F.desc("weight"), "feature").limit(k)


# ----------------------------------------------------------------------------- tree jobs

def tree_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree over two-feature points; test rows with decoded predicted classes."""
    points = L.accepted(L.parse_point_lines(_lines(spark, data_dir)), ["line_id", "features", "class"])
    points = points.withColumn("features", array_to_vector("features"))
    labeler = FE.index_labels(points, "class", "indexed_label")
    slots = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=3).fit(points)
    rows = FE.keyed_split(slots.transform(labeler.transform(points)), "line_id",
                          (0.7, 0.3), ("train", "test"), seed=42)
    tree = DecisionTreeClassifier(featuresCol="indexed_features", labelCol="indexed_label",
                                  maxDepth=5, maxBins=32, impurity="gini", seed=42)
    model = tree.fit(rows.where(F.col("split") == "train"))
    scored = T.decode_predictions(model.transform(rows.where(F.col("split") == "test")),
                                  labeler.labelsArray[0])
    return scored.select("line_id", "class", "predicted_class",
                         (F.col("predicted_class") == F.col("class")).alias("is_correct"))


def test_error(scored: DataFrame) -> DataFrame:
    """One row: n and the test error 1 - mean(is_correct)."""
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      (1 - F.avg(F.col("is_correct").cast("double"))).alias("test_error"))


def _iris_tree(spark: SparkSession, data_dir: str):
    iris = L.accepted(L.parse_iris_lines(_lines(spark, data_dir)), ["line_id", "features", "class"])
    iris = iris.withColumn("features", array_to_vector("features"))
    labeler = FE.index_labels(iris, "class", "label")
    slots = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=3).fit(iris)
    rows = FE.keyed_split(slots.transform(labeler.transform(iris)), "line_id",
                          (0.7, 0.3), ("train", "test"), seed=42)
    model = DecisionTreeRegressor(featuresCol="indexed_features", labelCol="label", maxDepth=5,
                                  maxBins=32, impurity="variance", seed=42).fit(
        rows.where(F.col("split") == "train"))
    return rows, model, labeler.labelsArray[0]


def indexed_label_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree on class indices of iris-like lines, decoded by truncation."""
    rows, model, labels = _iris_tree(spark, data_dir)
    scored = model.transform(rows.where(F.col("split") == "test"))
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_class",
                            labels=labels).transform(scored)
    return decoded.select("line_id", "class", "prediction", "predicted_class",
                          (F.col("prediction") == F.col("label")).alias("is_exact"))


def iris_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits and leaves of the iris class-index tree as a node table."""
    _, model, _ = _iris_tree(spark, data_dir)
    return T.node_table(spark, model, ["x1", "x2", "x3"])


def _libsvm_tree(spark: SparkSession, data_dir: str):
    parsed = _libsvm(_lines(spark, data_dir)).persist()
    try:
        slots = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=4).fit(parsed)
        rows = slots.transform(parsed)
        model = DecisionTreeRegressor(featuresCol="indexed_features", labelCol="label", maxDepth=5,
                                      maxBins=32, impurity="variance", seed=42).fit(
            rows.where(F.col("split") == "train"))
    finally:
        parsed.unpersist()
    return rows, model


def libsvm_tree_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance tree on sparse vectors with categorical slot detection; test metrics."""
    rows, model = _libsvm_tree(spark, data_dir)
    metrics = M.regression_metrics(model.transform(rows.where(F.col("split") == "test")))
    return metrics.select(F.col("n").alias("n_test"), "mse", "rmse", "mae", "r2",
                          F.lit(int(model.numNodes)).alias("num_nodes"))


def libsvm_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits and leaves of the sparse-vector regression tree as a node table."""
    _, model = _libsvm_tree(spark, data_dir)
    return T.node_table(spark, model, LIBSVM_FEATURES)


def hourly_rows(lines: DataFrame, require_all: bool = True) -> DataFrame:
    """Valid hourly rows with an 11-value feature vector and cnt as label.

    With ``require_all`` no field may be empty; otherwise only the features,
    the label and the row number must be present.
    """
    parsed = L.parse_hourly_lines(lines)
    needed = F.col("complete") if require_all else FE.all_present(
        L.HOURLY_FEATURES + ["cnt", "instant"])
    rows = parsed.where(F.col("reason").isNull() & needed)
    return (FE.assemble_vector(rows, L.HOURLY_FEATURES)
            .withColumn("label", F.col("cnt").cast("double")))


def _hourly_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = hourly_rows(_lines(spark, data_dir), require_all=False).select("line_id", "instant", "label", "features")
    return FE.keyed_split(rows, "line_id", (0.8, 0.1, 0.1), ("train", "validation", "test"), seed=42)


def _hourly_tree_errors(rows: DataFrame) -> DataFrame:
    rows.persist()
    try:
        model = DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=10,
                                      maxBins=10, impurity="variance", seed=42).fit(
            rows.where(F.col("split") == "train"))
    finally:
        rows.unpersist()
    scored = M.prediction_errors(model.transform(rows.where(F.col("split") == "test")))
    return scored.select("line_id", "instant", "label", "prediction", "abs_error", "is_exact")


def hourly_demand_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-10 tree of hourly demand on an 80/10/10 split; per-row test errors."""
    return _hourly_tree_errors(_hourly_split(spark, data_dir))


def glm_poisson_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson log-link coefficients of hourly counts on calendar and weather codes."""
    rows = hourly_rows(_lines(spark, data_dir)).select("label", "features").persist()
    try:
        model = LM.fit_glm(rows, family="poisson", link="log", reg=0.0, max_iter=100)
    finally:
        rows.unpersist()
    return LM.coefficient_table(spark, model, L.HOURLY_FEATURES)


# ----------------------------------------------------------------------------- k-means job

def point_token_rows(lines: DataFrame) -> DataFrame:
    """Numeric-token vectors of point lines with the most common width; a number beyond a double's range drops its line."""
    tokens = L.numeric_tokens(lines, ("points",)).where(F.forall("features", lambda x: x < float("inf"))).withColumn(
        "_w", F.size("features"))
    mode = (tokens.groupBy("_w").agg(F.count(F.lit(1)).alias("_c"))
            .orderBy(F.desc("_c"), "_w").limit(1).select(F.col("_w").alias("_mode")))
    return tokens.join(F.broadcast(mode), F.col("_w") == F.col("_mode")).drop("_w", "_mode")


def kmeans_clustering_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Three clusters of point-line tokens; each line with its nearest centre and distance."""
    rows = point_token_rows(_lines(spark, data_dir))
    model = K.fit_kmeans(FE.to_vector(rows, "features", "vec"), features="vec", seed=seed)
    centres = K.ordered_centres(model)
    return K.assign_nearest(rows, centres).select("line_id", "cluster", "distance")


# ----------------------------------------------------------------------------- job reports

def survival_cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 smallest-label records scored by the refitted best cross-validated model."""
    records = _survival_records(_lines(spark, data_dir))
    _, model = survival_cv(spark, records, work_path(spark, "survival-cv-model"))
    return first_predictions(model.transform(records), 12, 2)


def _point_tree(spark: SparkSession, data_dir: str):
    points = L.accepted(L.parse_point_lines(_lines(spark, data_dir)), ["line_id", "features", "class"])
    points = points.withColumn("features", array_to_vector("features"))
    labeler = FE.index_labels(points, "class", "indexed_label")
    slots = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=3).fit(points)
    rows = FE.keyed_split(slots.transform(labeler.transform(points)), "line_id",
                          (0.7, 0.3), ("train", "test"), seed=42)
    tree = DecisionTreeClassifier(featuresCol="indexed_features", labelCol="indexed_label",
                                  maxDepth=5, maxBins=32, impurity="gini", seed=42)
    return tree.fit(rows.where(F.col("split") == "train"))


def point_tree_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline test error of the point classifier."""
    return test_error(tree_classifier_job(spark, data_dir))


def point_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits and leaves of the point classifier as a node table."""
    return T.node_table(spark, _point_tree(spark, data_dir), ["x1", "x2"])


def iris_tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test lines whose regressed class index is exactly right."""
    scored = indexed_label_tree_job(spark, data_dir)
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.col("is_exact").cast("double")).alias("accuracy"))


def hourly_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the 80/10/10 hourly split with the tree's test RMSE, MAE and R-squared."""
    rows = _hourly_split(spark, data_dir)
    scored = _hourly_tree_errors(rows)
    counts = rows.groupBy().pivot("split", ["train", "validation", "test"]).count()
    metrics = M.regression_metrics(scored).select("rmse", "mae", "r2")
    return counts.select(F.coalesce("train", F.lit(0)).alias("n_train"),
                         F.coalesce("validation", F.lit(0)).alias("n_validation"),
                         F.coalesce("test", F.lit(0)).alias("n_test")).crossJoin(metrics)


def point_kmeans_centres(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Ordered centres, sizes and within-cluster cost of the point-line clustering."""
    rows = point_token_rows(_lines(spark, data_dir))
    model = K.fit_kmeans(FE.to_vector(rows, "features", "vec"), features="vec", seed=seed)
    centres = K.ordered_centres(model)
    return K.cluster_summary(spark, K.assign_nearest(rows, centres), centres)
