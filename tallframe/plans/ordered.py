"""Queries whose results depend on row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions.scalars import is_finite
from tallframe.operators.aggregates import first_rows
from tallframe.operators.ordering import (
    Ordering,
    nulls_last,
    with_previous_row,
    with_row_index,
    zip_ordered,
)
from tallframe.sources.tables import read_table, physical_row_id
from tallframe.storage import materialize

_TIME_SORT_KEYS = ["rated_at", "rating_id"]

_TIMELINE_SQL = """(
    SELECT DISTINCT rating_id, item_id, rating, rated_at FROM ratings
    WHERE item_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
)"""


def _read_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated ratings that have an item ID, a timestamp and a finite value."""
    ratings = read_table(spark, data_dir, "ratings").drop("user_id")
    valid_df = ratings.filter(
        F.isnotnull("item_id") & F.isnotnull("rated_at") & is_finite("rating")
    )
    return materialize(valid_df.distinct())


def adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each rating with the previous rating for the same item."""
    timeline = _read_timeline(spark, data_dir)
    paired = with_previous_row(
        timeline, ["rating_id", "rating"], _TIME_SORT_KEYS, group=["item_id"]
    )
    return paired.filter(F.isnotnull("previous")).select(
        "rating_id",
        "item_id",
        "rating",
        F.col("previous.rating_id").alias("previous_id"),
        F.col("previous.rating").alias("previous_rating"),
    )


ADJACENT_PAIRS_SQL = f"""
SELECT rating_id, item_id, rating,
       lag(rating_id) OVER by_time AS previous_id, lag(rating) OVER by_time AS previous_rating
FROM {_TIMELINE_SQL}
WINDOW by_time AS (PARTITION BY item_id ORDER BY rated_at, rating_id)
QUALIFY previous_id IS NOT NULL
"""


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of ratings in time order, overall and per item."""
    df = timeline = _read_timeline(spark, data_dir)
    for output_col, group_cols in (
        ("running_total", []),
        ("item_running_total", ["item_id"]),
    ):
        ordering = Ordering(timeline, _TIME_SORT_KEYS, group_cols)
        df = ordering.arrange(df).withColumn(output_col, ordering.running_sum("rating"))
    return df.select("rating_id", "item_id", "running_total", "item_running_total")


RUNNING_SUM_SQL = f"""
SELECT rating_id, item_id,
       sum(rating) OVER (ORDER BY rated_at, rating_id) AS running_total,
       sum(rating) OVER (PARTITION BY item_id ORDER BY rated_at, rating_id) AS item_running_total
FROM {_TIMELINE_SQL}
"""


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive indices to the rating lines, ordered by file name and line ID."""
    lines = read_table(spark, data_dir, "rating_lines").select("line_id", "file_name")
    return with_row_index(lines, ["file_name", "line_id"])


ROW_INDEX_SQL = """
SELECT line_id, file_name, row_number() OVER (ORDER BY file_name, line_id) - 1 AS row_index
FROM rating_lines
"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings sorted by item ID and rating ID, with a zero-based row index."""
    columns = ["item_id", "rating_id", "user_id"]
    df = read_table(spark, data_dir, "ratings").select(
        *columns, physical_row_id().alias("copy")
    )
    sort_keys = [*nulls_last("item_id"), "rating_id", "copy"]
    return with_row_index(df, sort_keys, "pos").select("pos", *columns)


SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY item_id NULLS LAST, rating_id) - 1 AS pos,
       item_id, rating_id, user_id
FROM ratings ORDER BY pos
"""


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip the requests sorted by request ID with the requests sorted by item ID."""
    requests = read_table(spark, data_dir, "rating_requests")
    left = requests.select(F.col("request_id").alias("left_request_id"))
    right = requests.select("request_id", "item_id").toDF(
        "right_request_id", "right_item_id"
    )
    return zip_ordered(
        Ordering(left, ["left_request_id"]),
        Ordering(right, [*nulls_last("right_item_id"), "right_request_id"]),
    )


ZIP_BY_POSITION_SQL = """
SELECT *
FROM (SELECT row_number() OVER (ORDER BY request_id) - 1 AS pos, request_id AS left_request_id
      FROM rating_requests)
JOIN (SELECT row_number() OVER (ORDER BY item_id NULLS LAST, request_id) - 1 AS pos,
             request_id AS right_request_id, item_id AS right_item_id
      FROM rating_requests) USING (pos)
"""


def take_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three earliest ratings."""
    ratings = read_table(spark, data_dir, "ratings").drop("rating")
    return first_rows(ratings, [*nulls_last("rated_at"), "rating_id"], 3).drop(
        "rated_at"
    )


TAKE_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY rated_at NULLS LAST, rating_id)::INTEGER AS pos,
       rating_id, user_id, item_id
FROM ratings QUALIFY pos <= 3
"""


def smallest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four lowest ratings."""
    ratings = read_table(spark, data_dir, "ratings").select("rating_id", "rating")
    return first_rows(ratings.filter(is_finite("rating")), ["rating", "rating_id"], 4)


SMALLEST_VALUES_SQL = """
SELECT row_number() OVER (ORDER BY rating, rating_id)::INTEGER AS pos, rating_id, rating
FROM ratings WHERE isfinite(rating) QUALIFY pos <= 4
"""
