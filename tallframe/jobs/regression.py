"""Regression jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallframe.errors import empty_on_insufficient_data
from tallframe.jobs.output import JobOutput
from tallframe.models import metrics
from tallframe.models.isotonic import IsotonicRegression
from tallframe.models.linear import LinearRegression
from tallframe.operators.sampling import TrainTestSplit
from tallframe.sources.formats import LabeledPoints, WeightedPoints
from tallframe.stats.bootstrap import WEIGHT_SCHEMA, Bootstrap


@empty_on_insufficient_data(
    "line_id long, label double, prediction double, rmse double"
)
def linear_regression(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    line_format: LabeledPoints = LabeledPoints(),
    learner: LinearRegression = LinearRegression(),
) -> DataFrame:
    """Fit a linear model to all ``label,x1 x2 ...`` lines and report the training RMSE."""
    output = JobOutput(spark, output_path, model_path)
    points = output.ingest(input_path, line_format).rows
    model = output.keep(learner.fit(points))
    predictions = model.transform(points).select("line_id", "label", "prediction")
    return output.evaluate(predictions, rmse=metrics.rmse())


@empty_on_insufficient_data(
    "line_id long, feature double, label double, prediction double, mse double"
)
def isotonic_regression(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    split: TrainTestSplit = TrainTestSplit(),
    learner: IsotonicRegression = IsotonicRegression(),
) -> DataFrame:
    """Fit an isotonic regression model to ``label,feature`` lines and report the test MSE."""
    output = JobOutput(spark, output_path, model_path)
    train_df, test_df = split.apply(output.ingest(input_path, WeightedPoints()).rows)
    model = output.keep(learner.fit(train_df))
    output.report("boundaries", model.knots.orderBy("boundary"))
    predictions = model.transform(test_df).select(
        "line_id", "feature", "label", "prediction"
    )
    return output.evaluate(predictions, mse=metrics.mse())


@empty_on_insufficient_data(WEIGHT_SCHEMA)
def regression_bootstrap(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    line_format: LabeledPoints = LabeledPoints(),
    bootstrap: Bootstrap = Bootstrap(),
) -> DataFrame:
    """Estimate the standard errors of least-squares weights by bootstrap resampling."""
    output = JobOutput(spark, output_path)
    parsed = output.ingest(input_path, line_format)
    weights = bootstrap.least_squares(parsed.rows, parsed.line_format.width).coalesce(1)
    output.report("weights", weights)
    return weights
