"""Jobs that train and evaluate classifiers using a train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import empty_on_insufficient_data
from tallframe.functions.scalars import constant_array
from tallframe.jobs.output import JobOutput
from tallframe.models import metrics
from tallframe.models.bayes import NaiveBayes
from tallframe.models.linear import LinearSvm, LogisticRegression
from tallframe.models.softmax import MultinomialLogisticRegression
from tallframe.models.tree import DecisionTree
from tallframe.operators.sampling import TrainTestSplit
from tallframe.sources.formats import LabeledPoints, SparsePoints
from tallframe.storage import write_small_file


def load_classification_points(
    output: JobOutput, input_path: str, classes: int = 2
) -> DataFrame:
    """Load the LIBSVM records whose label is an integer in ``[0, classes)``."""
    df = output.ingest(input_path, SparsePoints(labels=tuple(range(classes)))).rows
    return df.withColumn("label", F.col("label").cast("int"))


@empty_on_insufficient_data(
    "line_id long, label int, probability double, prediction int, micro_precision double"
)
def logistic_regression(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    split: TrainTestSplit = TrainTestSplit(),
    learner: LogisticRegression = LogisticRegression(),
) -> DataFrame:
    """Fit binary logistic regression to LIBSVM data and report its held-out precision."""
    output = JobOutput(spark, output_path, model_path)
    train_df, test_df = split.apply(load_classification_points(output, input_path))
    model = output.keep(learner.fit(train_df))
    predictions = model.transform(test_df).select(
        "line_id", "label", "probability", "prediction"
    )
    return output.evaluate(predictions, micro_precision=metrics.micro_precision())


@empty_on_insufficient_data(
    "line_id long, label int, margin double, prediction int, accuracy double"
)
def linear_svm(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    split: TrainTestSplit = TrainTestSplit(),
    learner: LinearSvm = LinearSvm(),
) -> DataFrame:
    """Fit a linear support vector machine to LIBSVM data and report its held-out accuracy."""
    output = JobOutput(spark, output_path, model_path)
    train_df, test_df = split.apply(load_classification_points(output, input_path))
    model = output.keep(learner.fit(train_df))
    predictions = model.transform(test_df).select(
        "line_id", "label", "margin", "prediction"
    )
    return output.evaluate(predictions, accuracy=metrics.accuracy())


@empty_on_insufficient_data(
    "line_id long, is_train boolean, label int, leaf_id int, prediction int, test_error double"
)
def decision_tree(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    split: TrainTestSplit = TrainTestSplit(training_share=0.7),
    learner: DecisionTree = DecisionTree(),
) -> DataFrame:
    """Fit a decision tree to LIBSVM data, write its rules and report its held-out error."""
    output = JobOutput(spark, output_path, model_path)
    points = split.mark(load_classification_points(output, input_path, learner.classes))
    model = output.keep(learner.fit(points.filter("is_train")))
    write_small_file(spark, output.path("rules.txt"), model.rules())
    predictions = model.transform(points).select(
        "line_id", "is_train", "label", "leaf_id", "prediction"
    )
    return output.evaluate(
        predictions, predictions.filter("NOT is_train"), test_error=metrics.error_rate()
    )


@empty_on_insufficient_data(
    "line_id long, label double, prediction double, log_score double, accuracy double"
)
def naive_bayes(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    line_format: LabeledPoints = LabeledPoints(non_negative=True),
    split: TrainTestSplit = TrainTestSplit(),
    learner: NaiveBayes = NaiveBayes(),
) -> DataFrame:
    """Fit naive Bayes to labelled count vectors and report its held-out accuracy."""
    output = JobOutput(spark, output_path, model_path)
    train_df, test_df = split.apply(output.ingest(input_path, line_format).rows)
    model = output.keep(learner.fit(train_df))
    predictions = model.transform(test_df).select(
        "line_id", "label", "prediction", "log_score"
    )
    return output.evaluate(predictions, accuracy=metrics.accuracy())


@empty_on_insufficient_data(
    "line_id long, is_train boolean, label double, prediction double, log_loss double, "
    "accuracy double"
)
def multinomial_regression(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    line_format: LabeledPoints = LabeledPoints(),
    split: TrainTestSplit = TrainTestSplit(),
    learner: MultinomialLogisticRegression = MultinomialLogisticRegression(),
) -> DataFrame:
    """Fit multinomial logistic regression and report its held-out accuracy."""
    output = JobOutput(spark, output_path, model_path)
    points = split.mark(output.ingest(input_path, line_format).rows)
    model = output.keep(learner.fit(points.filter("is_train")))
    columns = ["line_id", "is_train", "label", "prediction", "log_loss"]
    predictions = model.transform(points).select(columns)
    return output.evaluate(
        predictions, predictions.filter("NOT is_train"), accuracy=metrics.accuracy()
    )


@empty_on_insufficient_data(
    "line_id long, is_train boolean, label int, probabilities array<double>, prediction int, "
    "micro_precision double"
)
def sparse_multinomial_regression(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    classes: int = 10,
    split: TrainTestSplit = TrainTestSplit(),
    learner: MultinomialLogisticRegression = MultinomialLogisticRegression(),
) -> DataFrame:
    """Fit multinomial logistic regression to LIBSVM data (labels from 0) and report precision."""
    output = JobOutput(spark, output_path, model_path)
    points = split.mark(load_classification_points(output, input_path, classes))
    model = output.keep(learner.fit(points.filter("is_train")))
    prob_by_label = F.map_from_arrays(
        constant_array(model.labels.tolist()), "probabilities"
    )
    all_labels = constant_array(list(range(classes)))
    class_probs = F.transform(
        all_labels, lambda label: F.coalesce(prob_by_label[label], F.lit(0.0))
    )
    prediction_cols = class_probs.alias("probabilities"), F.col("prediction").cast(
        "int"
    )
    predictions = model.transform(points).select(
        "line_id", "is_train", "label", *prediction_cols
    )
    test_predictions = predictions.filter("NOT is_train")
    return output.evaluate(
        predictions, test_predictions, micro_precision=metrics.micro_precision()
    )
