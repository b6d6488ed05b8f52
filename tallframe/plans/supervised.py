"""Supervised learning queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData, empty_on_insufficient_data
from tallframe.functions.scalars import normalize_negative_zero
from tallframe.jobs import classification, regression, scoring, selection
from tallframe.models import metrics
from tallframe.models.bayes import NaiveBayes
from tallframe.models.isotonic import IsotonicRegression
from tallframe.models.linear import LinearSvm, LogisticRegression
from tallframe.models.softmax import MultinomialLogisticRegression
from tallframe.models.tree import DecisionTree
from tallframe.operators.joins import lookup_join
from tallframe.operators.sampling import TrainTestSplit
from tallframe.plans.inputs import CLASSES, REGRESSION, RESPONSES, SPARSE_BINARY
from tallframe.session import run_concurrent_fits
from tallframe.stats.roc import roc_curve
from tallframe.storage import new_storage_path, materialize, write_small_file

_TRAINS_SQL = "('0x' || md5('11:' || line_id)[:8])::BIGINT / pow(2, 32) < 0.6"


def naive_bayes_sql(train_filter: str, test_filter: str) -> str:
    """Build CTEs that fit naive Bayes (``model``) and classify the test rows (``best``)."""
    return f"""
    WITH elements AS (
        SELECT line_id, label, generate_subscripts(features, 1)::INTEGER AS feature_index,
               unnest(features) AS x
        FROM {CLASSES.usable_sql}
    ),
    model AS (
        SELECT label, feature_index,
               ln((count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY feature_index))
                   AS log_prior,
               ln((sum(x) + 1) / sum(sum(x) + 1) OVER (PARTITION BY label)) AS log_likelihood
        FROM elements WHERE {train_filter} GROUP BY label, feature_index
    ),
    best AS (
        SELECT line_id, e.label, m.label AS prediction,
               any_value(log_prior) + sum(x * log_likelihood) AS log_score
        FROM elements AS e JOIN model AS m USING (feature_index)
        WHERE {test_filter} GROUP BY line_id, e.label, m.label
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY log_score DESC, prediction) = 1
    )"""


def _read_binary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = SPARSE_BINARY.usable(spark, data_dir)
    return materialize(points.withColumn("label", F.col("label").cast("int")))


def linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear regression and return predictions for all rows, with the overall error."""
    paths = REGRESSION.job_paths(spark, data_dir)
    return regression.linear_regression(spark, *paths, REGRESSION.line_format)


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on sparse points and return test predictions and precision."""
    return classification.logistic_regression(
        spark, *SPARSE_BINARY.job_paths(spark, data_dir)
    )


def linear_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on sparse points and return test predictions and accuracy."""
    return classification.linear_svm(spark, *SPARSE_BINARY.job_paths(spark, data_dir))


def naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on count vectors and return test predictions and accuracy."""
    paths = CLASSES.job_paths(spark, data_dir)
    return classification.naive_bayes(spark, *paths, CLASSES.line_format)


NAIVE_BAYES_JOB_SQL = f"""{naive_bayes_sql(_TRAINS_SQL, f"NOT {_TRAINS_SQL}")}
SELECT *, avg((label = prediction)::DOUBLE) OVER () AS accuracy FROM best
"""


@empty_on_insufficient_data(
    "label double, feature_index int, log_prior double, log_likelihood double"
)
def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log priors and log likelihoods of a saved and reloaded naive Bayes model."""
    fitted = NaiveBayes().fit(CLASSES.usable(spark, data_dir))
    model = fitted.save_and_reload(spark, new_storage_path(spark, "model"))
    return model.parameters().select(
        "label",
        (F.col("feature") + 1).alias("feature_index"),
        F.col("offset").alias("log_prior"),
        F.col("weight").alias("log_likelihood"),
    )


NAIVE_BAYES_PARAMETERS_SQL = f"{naive_bayes_sql('true', 'false')} SELECT * FROM model"


def multiclass_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the softmax regression prediction and per-row loss for every count vector."""
    paths = CLASSES.job_paths(spark, data_dir)
    estimator = MultinomialLogisticRegression(solver="newton")
    job_args = CLASSES.line_format, TrainTestSplit(), estimator
    scored = classification.multinomial_regression(spark, *paths, *job_args)
    return scored.drop("accuracy")


def decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree and return each sparse point's leaf and class, with the test error."""
    return classification.decision_tree(
        spark, *SPARSE_BINARY.job_paths(spark, data_dir)
    )


@empty_on_insufficient_data(
    "node_id int, feature_index int, threshold double, n_lines long, n_positive long, "
    "prediction int"
)
def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on all sparse points, write its rules and return its nodes with sample counts."""
    model = DecisionTree().fit(_read_binary_points(spark, data_dir))
    write_small_file(
        spark, f"{new_storage_path(spark, 'output')}/rules.txt", model.rules()
    )
    counts = F.col("class_counts")
    return model.node_table(spark).select(
        "node_id",
        "feature_index",
        "threshold",
        (counts[0] + counts[1]).alias("n_lines"),
        counts[1].alias("n_positive"),
        "prediction",
    )


def isotonic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic regression on the responses and return test predictions and error."""
    return regression.isotonic_regression(spark, *RESPONSES.job_paths(spark, data_dir))


@empty_on_insufficient_data(
    "feature double, n_points long, mean_label double, fitted double"
)
def isotonic_fitted_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic regression on all responses and predict at each distinct feature value."""
    points = materialize(
        RESPONSES.usable(spark, data_dir)
        .groupBy(normalize_negative_zero("feature").alias("feature"))
        .agg(F.count("*").alias("weight"), F.avg("label").alias("label"))
    )
    curve = IsotonicRegression().fit(points).transform(points)
    return curve.toDF("feature", "n_points", "mean_label", "fitted")


@empty_on_insufficient_data(
    "line_id long, label int, margin double, probability double, mse double"
)
def svm_isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate test-set SVM margins into probabilities using isotonic regression."""
    points = TrainTestSplit().mark(_read_binary_points(spark, data_dir))
    svm_model = LinearSvm().fit(points.filter("is_train"))
    margins = materialize(svm_model.with_margin(points).drop("indices", "entries"))
    train_df = margins.filter("is_train")
    test_df = margins.filter("NOT is_train").drop("is_train")
    calibrator = IsotonicRegression().fit(
        train_df.withColumnRenamed("margin", "feature")
    )
    calibrated = calibrator.transform(test_df, "margin", "probability")
    mse = calibrated.agg(metrics.mse("probability")).first()[0]
    return calibrated.withColumn("mse", F.lit(mse).cast("double"))


def svm_roc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve point for each test-set SVM margin, with the overall AUC."""
    train_df, test_df = TrainTestSplit().apply(_read_binary_points(spark, data_dir))
    margins = (
        LinearSvm()
        .fit(train_df)
        .with_margin(test_df)
        .select("line_id", "label", "margin")
    )
    scored = materialize(margins.withColumn("threshold", F.round("margin", 9)))
    curve, auc = roc_curve(scored, "threshold")
    points = lookup_join(scored, curve, ["threshold"]).drop("threshold")
    return points.withColumn("roc_auc", F.lit(auc).cast("double"))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrices for logistic regression, SVM and tree models on the same split."""
    train_df, test_df = TrainTestSplit().apply(_read_binary_points(spark, data_dir))
    estimators = {
        "logistic": LogisticRegression(),
        "svm": LinearSvm(),
        "tree": DecisionTree(),
    }

    def fit_and_evaluate(name: str) -> DataFrame:
        try:
            scored = estimators[name].fit(train_df).transform(test_df)
        except NotEnoughData:
            scored = test_df.withColumn("prediction", F.lit(0))
        return metrics.confusion_matrix(scored).select(F.lit(name).alias("model"), "*")

    confusion_matrices = run_concurrent_fits(spark, fit_and_evaluate, zip(estimators))
    return reduce(DataFrame.unionByName, confusion_matrices.values())


def sparse_multinomial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten-class softmax regression and return class probabilities for every sparse point."""
    paths = SPARSE_BINARY.job_paths(spark, data_dir)
    return classification.sparse_multinomial_regression(spark, *paths)


def tree_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-fold cross-validation errors for trees with both impurities and two depths."""
    return selection.tree_cross_validation(
        spark, *SPARSE_BINARY.job_paths(spark, data_dir)
    )


def regression_bootstrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least-squares weights for 100 bootstrap samples, with their standard errors."""
    source, output, _ = REGRESSION.job_paths(spark, data_dir)
    return regression.regression_bootstrap(
        spark, source, output, REGRESSION.line_format
    )


@empty_on_insufficient_data(
    "line_id long, label double, margin double, svm_prediction int, tree_prediction int"
)
def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all sparse points, labeled or not, with saved SVM and decision tree models."""
    points = _read_binary_points(spark, data_dir)

    def fit_and_score(
        estimator: LinearSvm | DecisionTree, split: TrainTestSplit
    ) -> DataFrame:
        source, output, model_path = SPARSE_BINARY.job_paths(spark, data_dir)
        estimator.fit(split.apply(points)[0]).save(spark, model_path)
        return scoring.score(spark, source, output, model_path)

    svm_df = fit_and_score(LinearSvm(), TrainTestSplit()).withColumnRenamed(
        "prediction", "svm_prediction"
    )
    try:
        tree_df = fit_and_score(DecisionTree(), TrainTestSplit(training_share=0.7))
    except NotEnoughData:
        return svm_df.withColumn("tree_prediction", F.lit(None).cast("int"))
    return svm_df.join(
        tree_df.selectExpr("line_id", "prediction tree_prediction"), "line_id"
    )
