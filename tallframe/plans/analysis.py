"""Queries for statistics, matrix decompositions and similarity."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import empty_on_insufficient_data
from tallframe.functions.scalars import is_finite
from tallframe.functions.vectors import is_finite_vector
from tallframe.jobs import analysis
from tallframe.linalg import similarity
from tallframe.linalg.decompositions import (
    LeastSquares,
    PrincipalComponents,
    SingularVectors,
)
from tallframe.linalg.moments import compute_moments
from tallframe.models.item_neighbours import recommend_by_neighbours
from tallframe.plans.inputs import RESPONSES, SPARSE, VECTORS
from tallframe.sources.local import create_local_dataframe
from tallframe.sources.tables import read_table, table_path
from tallframe.stats.correlation import correlate_series
from tallframe.stats.goodness_of_fit import chi_square_test
from tallframe.stats.summary import sparse_summary
from tallframe.storage import new_storage_path, materialize

_FEATURES, _TARGETS = 16, 3


def _mid_rank_sql(column: str, partition_clause: str = "") -> str:
    window = f"({partition_clause} ORDER BY {column})"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2"


def _correlation_sql(x: str, y: str) -> str:
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"


def column_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and Pearson and Spearman correlations for the eight features."""
    output_path = new_storage_path(spark, "output")
    return analysis.column_statistics(
        spark, VECTORS.path(data_dir), output_path, VECTORS.line_format
    )


COLUMN_STATISTICS_JOB_SQL = f"""
WITH elements AS (
    SELECT *, {_mid_rank_sql("x", "PARTITION BY col")} AS r
    FROM (SELECT line_id, (generate_subscripts(features, 1) - 1)::INTEGER AS col,
                 unnest(features) AS x
          FROM {VECTORS.usable_sql})
)
SELECT unnest(['max', 'min', 'mean', 'variance', 'norm_l1', 'norm_l2']) AS statistic,
       col AS col_a, col AS col_b,
       unnest([max(x), min(x), avg(x), var_samp(x), sum(abs(x)), sqrt(sum(x * x))]) AS figure
FROM elements GROUP BY col
UNION ALL
SELECT unnest(['pearson', 'spearman']), a.col, b.col,
       unnest(if(a.col = b.col, [1, 1],
                 [{_correlation_sql("a.x", "b.x")}, {_correlation_sql("a.r", "b.r")}]))
FROM elements AS a JOIN elements AS b USING (line_id) GROUP BY a.col, b.col
"""


def sparse_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each LIBSVM feature, treating missing entries as zeros."""
    summary = sparse_summary(SPARSE.usable(spark, data_dir))
    return summary.select((F.col("index") + 1).alias("feature_index"), "*").drop(
        "index"
    )


SPARSE_COLUMN_SUMMARY_SQL = f"""
SELECT feature_index, count(*) FILTER (x <> 0) AS n_nonzero,
       if(count(*) < n, least(min(x), 0), min(x)) AS min_value,
       if(count(*) < n, greatest(max(x), 0), max(x)) AS max_value,
       sum(x) / n AS mean_value, (sum(x * x) - pow(sum(x), 2) / n) / nullif(n - 1, 0) AS variance,
       sum(abs(x)) AS norm_l1, sqrt(sum(x * x)) AS norm_l2
FROM (SELECT count(*) OVER () AS n, unnest(indices) + 1 AS feature_index, unnest(entries) AS x
      FROM {SPARSE.usable_sql})
GROUP BY feature_index, n
"""


def series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between the label and the feature."""
    points = materialize(RESPONSES.usable(spark, data_dir))
    return correlate_series(points, "line_id", "label", "feature")


SERIES_CORRELATION_SQL = f"""
SELECT count(*) AS n_points, {_correlation_sql("label", "feature")} AS pearson,
       {_correlation_sql("label_rank", "feature_rank")} AS spearman
FROM (SELECT *, {_mid_rank_sql("label")} AS label_rank, {_mid_rank_sql("feature")} AS feature_rank
      FROM {RESPONSES.usable_sql})
"""


def chi_square_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of star ratings since July 2025 against the earlier distribution."""
    is_recent = F.col("rated_at") >= F.lit(datetime(2025, 7, 1, tzinfo=UTC))
    categories = (
        F.struct(
            F.lit(stars).alias("stars"),
            F.count_if((F.floor("rating") == stars) & is_recent).alias("observed"),
            F.count_if((F.floor("rating") == stars) & ~is_recent).alias("expected"),
        )
        for stars in range(1, 6)
    )
    ratings = read_table(spark, data_dir, "ratings").filter(
        F.col("rating").between(1, 5)
    )
    counts = ratings.agg(F.array(*categories).alias("categories"))
    return chi_square_test(counts.select(F.inline("categories")))


CHI_SQUARE_FIT_SQL = """
WITH counts AS (
    SELECT stars::INTEGER AS stars,
           count(*) FILTER (rated_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00') AS observed,
           count(*) FILTER (rated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS baseline
    FROM range(1, 6) AS every(stars) LEFT JOIN ratings ON floor(rating) = stars AND rating <= 5
    GROUP BY stars
),
scaled AS (
    SELECT stars, observed,
           baseline * sum(observed) OVER () / nullif(sum(baseline) OVER (), 0) AS expected
    FROM counts
)
SELECT *, 4 AS degrees_of_freedom, exp(-statistic / 2) * (1 + statistic / 2) AS p_value
FROM (SELECT *, if(min(expected) OVER () > 0,
                   sum(pow(observed - expected, 2) / expected) OVER (), NULL) AS statistic
      FROM scaled)
"""


def row_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, column cosine similarities, PCA and SVD for the ``dense_rows`` matrix."""
    input_path = table_path(data_dir, "dense_rows")
    return analysis.row_matrix(
        spark, input_path, new_storage_path(spark, "output"), _FEATURES
    )


def _read_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dense_rows").filter(
        is_finite_vector("features", _FEATURES)
    )


@empty_on_insufficient_data("row_id long, pc1 double, pc2 double, pc3 double")
def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each matrix row onto the top three principal components."""
    rows = _read_matrix_rows(spark, data_dir)
    components = PrincipalComponents.of(
        compute_moments(rows, "features", _FEATURES, min_rows=2), 3
    )
    return rows.select("row_id", *components.scores())


@empty_on_insufficient_data(
    "row_id long, component int, singular_value double, u double"
)
def svd_left_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's entries in the top four left singular vectors."""
    rows = _read_matrix_rows(spark, data_dir)
    return SingularVectors.of(compute_moments(rows, "features", _FEATURES), 4).left(
        rows
    )


_SOLUTION_SCHEMA = "feature_index int, target_index int, coefficient double, matrix_rank int, rmse double"


@empty_on_insufficient_data(_SOLUTION_SCHEMA)
def least_squares_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the least-squares coefficients that predict the three targets from the features."""
    rows = _read_matrix_rows(spark, data_dir).filter(
        is_finite_vector("targets", _TARGETS)
    )
    solution = LeastSquares.solve(rows, _FEATURES, _TARGETS)
    coefficient_rows = [
        (feature, target, coefficient, solution.rank, solution.rmse[target])
        for (feature, target), coefficient in np.ndenumerate(solution.coefficients)
    ]
    return create_local_dataframe(spark, coefficient_rows, _SOLUTION_SCHEMA)


def sampled_column_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cosine similarities between LIBSVM features; reliable for similarities >= 0.5."""
    entries = F.inline(F.arrays_zip("indices", "entries")).alias("index", "cell_value")
    cells = (
        SPARSE.usable(spark, data_dir)
        .select(F.col("line_id").alias("row_idx"), entries)
        .filter(F.col("cell_value") != 0)
        .select("row_idx", (F.col("index") + 1).alias("col_idx"), "cell_value")
    )
    estimates = similarity.estimated_column_cosines(cells, threshold=0.5)
    return estimates.select(
        F.col("col_a").cast("int"), F.col("col_b").cast("int"), "estimate"
    )


def _read_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    has_keys = F.isnotnull("user_id") & F.isnotnull("item_id")
    return (
        read_table(spark, data_dir, "ratings")
        .filter(has_keys & is_finite("rating") & (F.col("rating") > 0))
        .groupBy("user_id", "item_id")
        .agg(F.max_by("rating", "rating_id").alias("rating"))
    )


def item_cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by cosine similarity of users' latest ratings."""
    cells = _read_latest_ratings(spark, data_dir).toDF(
        "row_idx", "col_idx", "cell_value"
    )
    return similarity.nearest_columns(cells, 10).select(
        F.col("col_a").alias("item_id"),
        F.col("rank").alias("neighbour_rank"),
        F.col("col_b").alias("neighbour_id"),
        "cosine",
        "n_common",
    )


_LATEST_RATINGS_SQL = """
    SELECT user_id, item_id, arg_max(rating, rating_id) AS x FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) AND rating > 0
    GROUP BY ALL
"""

ITEM_COSINE_NEIGHBOURS_SQL = f"""
WITH latest AS ({_LATEST_RATINGS_SQL}),
normed AS (SELECT *, sqrt(sum(x * x) OVER (PARTITION BY item_id)) AS norm FROM latest),
pairs AS (
    SELECT a.item_id, b.item_id AS neighbour_id,
           sum(a.x * b.x) / any_value(a.norm * b.norm) AS cosine, count(*) AS n_common
    FROM normed AS a JOIN normed AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL
)
SELECT item_id, row_number() OVER best_first::INTEGER AS neighbour_rank, * EXCLUDE (item_id)
FROM pairs
WINDOW best_first AS (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, neighbour_id)
QUALIFY neighbour_rank <= 10
"""


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated items per user with item-based collaborative filtering."""
    return recommend_by_neighbours(_read_latest_ratings(spark, data_dir))


ITEM_BASED_RECOMMENDATIONS_SQL = f"""
WITH rated AS ({_LATEST_RATINGS_SQL}),
votes AS (
    SELECT user_id, neighbour_id AS item_id, sum(x * cosine) AS score, count(*) AS n_votes
    FROM rated JOIN ({ITEM_COSINE_NEIGHBOURS_SQL}) USING (item_id) GROUP BY user_id, neighbour_id
)
SELECT user_id, row_number() OVER best_first::INTEGER AS item_rank, item_id, score, n_votes
FROM votes ANTI JOIN rated USING (user_id, item_id)
WINDOW best_first AS (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)
QUALIFY item_rank <= 10
"""
