"""Batch scoring with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallframe.jobs.output import JobOutput
from tallframe.models.base import Model, read_model_class_name
from tallframe.models.factorization import FactorModel
from tallframe.models.isotonic import IsotonicModel
from tallframe.models.kmeans import Centres
from tallframe.models.linear import LinearModel, LogisticClassifier, MarginClassifier
from tallframe.models.multiclass import ClassScorer
from tallframe.models.topics import TopicModel
from tallframe.models.tree_model import TreeModel
from tallframe.sources import formats

# Maps each model class to the input format of its training job.
_DEFAULT_LAYOUTS: dict[type[Model], str] = {
    LinearModel: "labeled",
    LogisticClassifier: "libsvm",
    MarginClassifier: "libsvm",
    ClassScorer: "labeled",
    TreeModel: "libsvm",
    IsotonicModel: "weighted",
    Centres: "dense",
    TopicModel: "labeled",
    FactorModel: "ratings",
}


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model, resolving its type from the stored class name."""
    model_classes = {
        model_class.__name__: model_class for model_class in _DEFAULT_LAYOUTS
    }
    return model_classes[read_model_class_name(spark, path)].load(spark, path)


def score(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    layout: str | None = None,
) -> DataFrame:
    """Score labeled or unlabeled input with a saved model of any type, without retraining.

    Each prediction includes its ``line_id``. ``layout`` has the same meaning as in ``load`` and is
    only required when the input format differs from the model's default training format.
    """
    model = load_model(spark, model_path)
    output = JobOutput(spark, output_path)
    line_format = _resolve_line_format(model, layout or _DEFAULT_LAYOUTS[type(model)])
    input_df = output.ingest(input_path, line_format).rows
    predictions = model.transform(input_df).drop("features", "indices", "entries")
    predictions.write.parquet(output.path("predictions"))
    return spark.read.schema(predictions.schema).parquet(output.path("predictions"))


def _resolve_line_format(model: Model, layout: str) -> formats.LineFormat:
    match layout:
        case "libsvm":
            return formats.SparsePoints(optional_label=True)
        case "weighted":
            return formats.WeightedPoints(optional_label=True)
        case "ratings":
            return formats.Ratings(optional_label=True)
        case "labeled":
            return formats.OptionallyLabeledPoints(_get_feature_count(model))
        case "dense":
            return formats.DenseVectors(_get_feature_count(model))
    raise ValueError(f"there is no layout {layout!r} for scoring")


def _get_feature_count(model: Model) -> int | None:
    if isinstance(model, Centres):
        return model.coordinates.shape[1]
    return (
        model.weights.count if isinstance(model, (LinearModel, ClassScorer)) else None
    )
