"""Streaming queries that process all available data in a table and return the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallframe.errors import empty_on_insufficient_data
from tallframe.models.bayes import NaiveBayes
from tallframe.plans.inputs import CLASSES, VECTORS
from tallframe.plans.supervised import naive_bayes_sql
from tallframe.sources.tables import table_path
from tallframe.storage import new_storage_path
from tallframe.streaming import scoring, totals
from tallframe.streaming.files import await_all


@empty_on_insufficient_data(
    "line_id long, label double, prediction double, log_score double"
)
def stream_score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a naive Bayes model, then use it to score a stream of count vectors."""
    source, output, model_path = CLASSES.job_paths(spark, data_dir)
    NaiveBayes().fit(CLASSES.usable(spark, data_dir)).save(spark, model_path)
    await_all(
        scoring.score_lines(
            spark, source, output, new_storage_path(spark, "progress"), model_path
        )
    )
    return scoring.read_predictions(spark, output).drop("file_name", "line")


STREAM_SCORE_SAVED_MODEL_SQL = f"{naive_bayes_sql('true', 'true')} SELECT * FROM best"


def stream_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate ratings, returning the final count, sum and mean per item."""
    output = new_storage_path(spark, "output")
    checkpoint = new_storage_path(spark, "progress")
    await_all(
        totals.track_item_totals(
            spark, table_path(data_dir, "ratings"), output, checkpoint
        )
    )
    return totals.item_totals_table(spark, output).read()


STREAM_ITEM_TOTALS_SQL = """
SELECT item_id, count(*) AS n_ratings, sum(rating) AS rating_sum, avg(rating) AS rating_mean
FROM (SELECT DISTINCT rating_id, item_id, rating FROM ratings)
WHERE item_id IS NOT NULL AND isfinite(rating) GROUP BY item_id
"""


def stream_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vectors and return the final summary statistics for each column."""
    output = new_storage_path(spark, "output")
    checkpoint = new_storage_path(spark, "progress")
    source = VECTORS.path(data_dir)
    width = VECTORS.line_format.width
    await_all(totals.track_column_summary(spark, source, output, checkpoint, width))
    return totals.column_summary_table(spark, output).read()


STREAM_COLUMN_SUMMARY_SQL = f"""
SELECT col_index, count(*) AS n_lines, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, var_samp(x) AS variance, sum(abs(x)) AS norm_l1,
       sqrt(sum(x * x)) AS norm_l2
FROM (SELECT (generate_subscripts(features, 1) - 1)::INTEGER AS col_index, unnest(features) AS x
      FROM {VECTORS.usable_sql})
GROUP BY col_index
"""
