"""Data ingestion and export queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions.text import format_array
from tallframe.plans import inputs
from tallframe.sources.formats import OK, sparse_width
from tallframe.sources.ingest import ParsedLines, ingest
from tallframe.sources.reports import read_tsv, write_tsv
from tallframe.sources.tables import read_table
from tallframe.storage import new_storage_path


def _ingest(spark: SparkSession, data_dir: str, table: inputs.LineTable) -> ParsedLines:
    return ingest(
        spark,
        table.path(data_dir),
        new_storage_path(spark, table.name),
        table.line_format,
    )


def _load_with_status(
    spark: SparkSession, data_dir: str, table: inputs.LineTable
) -> DataFrame:
    parsed = _ingest(spark, data_dir, table).table
    return parsed.select("line_id", "status", *table.line_format.field_names)


def load_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines of eight tab-separated numbers into a status and, if valid, a vector."""
    return _load_with_status(spark, data_dir, inputs.VECTORS)


LOAD_DENSE_VECTORS_SQL = inputs.VECTORS.parsed_sql


def load_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ``label,x1 ... x8`` line into a status and, if valid, its values."""
    return _load_with_status(spark, data_dir, inputs.REGRESSION)


LOAD_LABELED_POINTS_SQL = inputs.REGRESSION.parsed_sql


def load_sparse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each LIBSVM line into a status and, if valid, its entries and the dataset width."""
    points = _load_with_status(spark, data_dir, inputs.SPARSE)
    width = points.agg(sparse_width()).first()[0]
    return points.withColumn("width", F.when(F.col("status") == OK, width))


LOAD_SPARSE_POINTS_SQL = f"""
SELECT *, if(status = 'ok', coalesce(max(list_max(indices)) OVER () + 1, 0), NULL) AS width
FROM ({inputs.SPARSE.parsed_sql})
"""


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ``user,item,rating`` line into a status and, if valid, its values."""
    return _load_with_status(spark, data_dir, inputs.RATINGS)


LOAD_RATINGS_SQL = inputs.RATINGS.parsed_sql


def load_weighted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ``label,feature`` line into a status and, if valid, a point with weight 1."""
    return _load_with_status(spark, data_dir, inputs.RESPONSES)


LOAD_WEIGHTED_POINTS_SQL = inputs.RESPONSES.parsed_sql


def load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction as an itemset and as a bracketed string."""
    baskets = _ingest(spark, data_dir, inputs.BASKETS).rows
    return baskets.withColumn("formatted", format_array("basket"))


LOAD_BASKETS_SQL = f"""
SELECT *, '[' || array_to_string(basket, ',') || ']' AS formatted FROM {inputs.BASKETS.usable_sql}
"""


def write_tsv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ratings to TSV and read them back."""
    ratings = read_table(spark, data_dir, "ratings")
    report = ratings.withColumn("rated_micros", F.unix_micros("rated_at")).drop(
        "rated_at"
    )
    report_path = new_storage_path(spark, "report")
    write_tsv(report, report_path)
    return read_tsv(spark, report_path, report.schema)


WRITE_TSV_REPORT_SQL = """
SELECT rating_id, user_id, item_id, if(isfinite(rating), rating, NULL) AS rating,
       epoch_us(rated_at) AS rated_micros
FROM ratings
"""
