"""Streaming classification of input lines with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallframe.linalg.keyed import LocalVectors
from tallframe.models.multiclass import ClassScorer
from tallframe.sources.formats import OK, LabeledPoints
from tallframe.sources.ingest import drop_redundant_text
from tallframe.streaming.files import TriggerConfig, stream_lines

_SCHEMA = (
    "line_id long, file_name string, line string, "
    "label double, prediction double, log_score double, status string"
)


def score_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    model_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Classify a stream of labeled count vectors with a saved naive Bayes model.

    A single file sink appends predictions to the ``status=ok`` partition and invalid lines to the
    other status partitions, so both are committed atomically. Lines from text files have no ID, so
    their predictions retain the file name and raw text instead.
    """
    model = ClassScorer.load(spark, model_path)
    if not isinstance(model.weights, LocalVectors):
        raise ValueError(
            "a stream needs a model within the broadcast limit; score in batches"
        )
    line_format = LabeledPoints(width=model.weights.count, non_negative=True)
    parsed = line_format.parse(stream_lines(spark, input_path, pace))
    scored = model.transform(drop_redundant_text(parsed)).drop(
        "features", "probabilities"
    )
    writer = pace.writer(scored, checkpoint_path).partitionBy("status")
    return [writer.start(output_path, "parquet")]


def read_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the predictions committed by :func:`score_lines`."""
    output_df = spark.read.schema(_SCHEMA).parquet(output_path)
    return output_df.filter(F.col("status") == OK).drop("status")
