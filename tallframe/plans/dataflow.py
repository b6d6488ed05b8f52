"""Projections, samples, joins, aggregates and set operations on ratings and rating requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions.scalars import finite_or_null, is_finite, utc_date
from tallframe.operators import aggregates, sampling, sets
from tallframe.operators.joins import many_to_many_join
from tallframe.operators.rows import expand_range
from tallframe.sources.tables import read_table, physical_row_id

_PAIR_COLUMNS = ["user_id", "item_id"]


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_requests")


def project_and_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a string key and rescaled values for positive ratings, excluding the neutral 3."""
    rating = F.col("rating")
    filtered_ratings = _read_ratings(spark, data_dir).filter(
        is_finite(rating) & (rating > 0) & (rating != 3)
    )
    item_id = F.col("item_id").cast("string")
    user_id = F.col("user_id").cast("string")
    return filtered_ratings.select(
        "rating_id",
        F.concat(item_id, F.lit(":"), user_id).alias("pair_key"),
        rating.try_cast("int").alias("stars"),
        (2 * rating).alias("doubled"),
        ((rating - 1) / 4).alias("scaled"),
        F.pow(rating - 3, 2).alias("squared_gap"),
        F.sqrt(rating).alias("root"),
    )


PROJECT_AND_FILTER_SQL = """
SELECT rating_id, item_id || ':' || user_id AS pair_key,
       TRY_CAST(trunc(rating) AS INTEGER) AS stars, 2 * rating AS doubled,
       (rating - 1) / 4 AS scaled, pow(rating - 3, 2) AS squared_gap, sqrt(rating) AS root
FROM ratings WHERE isfinite(rating) AND rating > 0 AND rating <> 3
"""


def expand_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each part with ``p_size > 5`` into one row per integer from ``2 * p_size`` to 20."""
    size = F.col("p_size")
    parts = read_table(spark, data_dir, "part").filter(size > 5)
    doubled_sizes = parts.select(
        "p_partkey", F.try_multiply(size, F.lit(2)).alias("doubled")
    )
    return expand_range(doubled_sizes, "doubled", F.lit(20), "n")


EXPAND_RANGES_SQL = """
SELECT p_partkey, 2 * p_size AS doubled, unnest(range(2 * p_size, 21))::INTEGER AS n
FROM part WHERE p_size BETWEEN 6 AND 10
"""


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 10% of the requests using a fixed seed."""
    return sampling.sample_fraction(
        _read_requests(spark, data_dir), "request_id", 0.1, seed=0
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly four requests with replacement using a fixed seed."""
    sample = sampling.sample_exact(
        _read_requests(spark, data_dir), "request_id", 4, seed=0
    )
    return sample.withColumn("draw", F.col("draw").cast("int"))


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the requests with replacement to get one bootstrap replicate of the same size."""
    requests = _read_requests(spark, data_dir)
    return sampling.sample_exact(
        requests, "request_id", max(requests.count(), 1), seed=0
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a 30/70 random split, keeping duplicates in the same split."""
    split_index = sampling.split_index("rating_id", [0.3, 0.7], seed=1).alias(
        "split_index"
    )
    return _read_ratings(spark, data_dir).select(
        "rating_id", *_PAIR_COLUMNS, split_index
    )


RANDOM_SPLIT_SQL = """
SELECT rating_id, user_id, item_id,
       if(('0x' || md5('1:' || rating_id)[:8])::BIGINT / pow(2, 32) < 0.3, 0, 1) AS split_index
FROM ratings
"""


def self_join_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join the requests on ``user_id``."""
    requests = _read_requests(spark, data_dir)
    left, right = (
        requests.toDF(f"{side}_request_id", "user_id", f"{side}_item_id")
        for side in ("left", "right")
    )
    return many_to_many_join(left, right, ["user_id"])


SELF_JOIN_BY_USER_SQL = """
SELECT user_id, a.request_id AS left_request_id, a.item_id AS left_item_id,
       b.request_id AS right_request_id, b.item_id AS right_item_id
FROM rating_requests AS a JOIN rating_requests AS b USING (user_id)
"""


def join_on_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requests to ratings on ``user_id`` and ``item_id``."""
    ratings = _read_ratings(spark, data_dir).drop("rated_at")
    joined = many_to_many_join(_read_requests(spark, data_dir), ratings, _PAIR_COLUMNS)
    rating = finite_or_null("rating").alias("rating")
    return joined.select("request_id", "rating_id", *_PAIR_COLUMNS, rating)


JOIN_ON_PAIR_SQL = """
SELECT request_id, rating_id, user_id, item_id, if(isfinite(rating), rating, NULL) AS rating
FROM rating_requests JOIN ratings USING (user_id, item_id)
"""


def cogroup_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the rated and requested items by user."""
    inputs = {
        "rated_items": _read_ratings(spark, data_dir),
        "requested_items": _read_requests(spark, data_dir),
    }
    return aggregates.cogroup("user_id", "item_id", inputs).filter(
        F.isnotnull("user_id")
    )


COGROUP_BY_USER_SQL = """
SELECT user_id,
       coalesce(list(item_id ORDER BY item_id) FILTER (rated AND item_id IS NOT NULL), [])
           AS rated_items,
       coalesce(list(item_id ORDER BY item_id) FILTER (NOT rated AND item_id IS NOT NULL), [])
           AS requested_items
FROM (SELECT user_id, item_id, true AS rated FROM ratings
      UNION ALL SELECT user_id, item_id, false FROM rating_requests)
WHERE user_id IS NOT NULL GROUP BY user_id
"""


def cross_join_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings for every combination of item and UTC month, including zero counts."""
    ratings = _read_ratings(spark, data_dir).withColumn(
        "month", F.trunc(utc_date("rated_at"), "month")
    )
    grid = aggregates.count_grid(ratings, "item_id", "month", "n_rows")
    return grid.select(
        "item_id", F.date_format("month", "yyyy-MM").alias("year_month"), "n_rows"
    )


CROSS_JOIN_GRID_SQL = """
WITH dated AS (
    SELECT item_id, strftime(make_timestamp(epoch_us(rated_at)), '%Y-%m') AS year_month FROM ratings
)
SELECT item_id, year_month, coalesce(n_rows, 0) AS n_rows
FROM (SELECT item_id, unnest((SELECT list_distinct(list(year_month)) FROM dated)) AS year_month
      FROM dated WHERE item_id IS NOT NULL GROUP BY item_id)
LEFT JOIN (SELECT *, count(*) AS n_rows FROM dated GROUP BY ALL) USING (item_id, year_month)
"""


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into an array in ascending order."""
    valid_ratings = _read_ratings(spark, data_dir).filter(
        F.isnotnull("user_id") & is_finite("rating")
    )
    ratings_by_user = aggregates.group_values(
        valid_ratings, "user_id", "rating", "rating_list"
    )
    return ratings_by_user.withColumn("n_values", F.size("rating_list").cast("long"))


GROUP_VALUES_SQL = """
SELECT user_id, list(rating ORDER BY rating) AS rating_list, count(*) AS n_values
FROM ratings WHERE user_id IS NOT NULL AND isfinite(rating) GROUP BY user_id
"""


def group_values_in_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each item's rater IDs in ascending order, in pages of 1,000 to handle hot keys."""
    ratings = _read_ratings(spark, data_dir).select(
        *_PAIR_COLUMNS, physical_row_id().alias("position")
    )
    valid_ratings = ratings.filter(F.isnotnull("item_id"))
    pages = aggregates.group_values_in_pages(
        valid_ratings, "item_id", "user_id", "position", 1000
    )
    return pages.withColumnRenamed("values", "user_ids")


GROUP_VALUES_IN_PAGES_SQL = """
SELECT item_id, (place - 1) // 1000 AS page, list(user_id ORDER BY user_id) AS user_ids
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY user_id) AS place
      FROM ratings WHERE item_id IS NOT NULL AND user_id IS NOT NULL)
GROUP BY item_id, page
"""


def sum_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of each item's ratings."""
    return (
        _read_ratings(spark, data_dir)
        .filter(is_finite("rating"))
        .groupBy("item_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count("*").alias("n_ratings"))
        .withColumn("rating_mean", F.col("rating_sum") / F.col("n_ratings"))
    )


SUM_COUNT_BY_KEY_SQL = """
SELECT item_id, sum(rating) AS rating_sum, count(*) AS n_ratings, avg(rating) AS rating_mean
FROM ratings WHERE isfinite(rating) GROUP BY item_id
"""


def max_then_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each item's daily maximum ratings, clamping negative maxima to 0."""
    return aggregates.aggregate_in_two_levels(
        _read_ratings(spark, data_dir).filter(
            F.isnotnull("item_id") & is_finite("rating")
        ),
        keys=["item_id"],
        bucket=utc_date("rated_at"),
        within_bucket=F.greatest(F.lit(0.0), F.max("rating")),
        across_buckets={"n_buckets": F.count, "peak_sum": F.sum},
    )


MAX_THEN_SUM_SQL = """
SELECT item_id, count(*) AS n_buckets, sum(peak) AS peak_sum
FROM (SELECT item_id, greatest(0, max(rating)) AS peak
      FROM ratings WHERE item_id IS NOT NULL AND isfinite(rating)
      GROUP BY item_id, make_timestamp(epoch_us(rated_at))::DATE)
GROUP BY item_id
"""


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, sums and the mean over all ratings in a single pass."""
    rating = finite_or_null("rating")
    return _read_ratings(spark, data_dir).agg(
        F.count("*").alias("n_rows"),
        F.count(rating).alias("n_rated"),
        F.count_if(rating > 3).alias("n_high"),
        F.coalesce(F.sum(rating), F.lit(0.0)).alias("rating_sum"),
        F.coalesce(F.sum(rating * rating), F.lit(0.0)).alias("square_sum"),
        F.avg(rating).alias("rating_mean"),
    )


GLOBAL_TOTALS_SQL = """
SELECT count(*) AS n_rows, count(r) AS n_rated, count(*) FILTER (r > 3) AS n_high,
       coalesce(sum(r), 0) AS rating_sum, coalesce(sum(r * r), 0) AS square_sum,
       avg(r) AS rating_mean
FROM (SELECT if(isfinite(rating), rating, NULL) AS r FROM ratings)
"""


def _read_requested_and_rated_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_requests(spark, data_dir).select(_PAIR_COLUMNS), _read_ratings(
        spark, data_dir
    ).select(_PAIR_COLUMNS)


def union_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the user-item pairs from requests and ratings, keeping duplicates."""
    requested_pairs, rated_pairs = _read_requested_and_rated_pairs(spark, data_dir)
    return rated_pairs.unionByName(requested_pairs)


UNION_PAIRS_SQL = """
SELECT user_id, item_id FROM ratings UNION ALL SELECT user_id, item_id FROM rating_requests
"""


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs across requests and ratings."""
    return union_pairs(spark, data_dir).distinct()


DISTINCT_PAIRS_SQL = f"SELECT DISTINCT * FROM ({UNION_PAIRS_SQL})"


def intersect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-item pairs that appear in both requests and ratings."""
    return sets.intersect(*_read_requested_and_rated_pairs(spark, data_dir))


INTERSECT_PAIRS_SQL = """
SELECT user_id, item_id FROM rating_requests INTERSECT SELECT user_id, item_id FROM ratings
"""


def subtract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-item pair of each request that has no matching rating."""
    return sets.subtract(*_read_requested_and_rated_pairs(spark, data_dir))


SUBTRACT_PAIRS_SQL = """
SELECT user_id, item_id FROM rating_requests AS q
ANTI JOIN ratings AS r
  ON q.user_id IS NOT DISTINCT FROM r.user_id AND q.item_id IS NOT DISTINCT FROM r.item_id
"""
