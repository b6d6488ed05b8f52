"""Tests for column expressions, using cases that can be verified by hand."""

from __future__ import annotations

import bisect
from datetime import UTC, date, datetime
from math import inf, nan

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tallframe.functions import draws, scalars, text, vectors
from tests import brute_force
from tests.support import assert_rows_equal, collect_columns, make_dataframe

ONE_TO_TEN = [float(n) for n in range(1, 11)]


def evaluate_on_vector(spark, vector, *expressions):
    return list(
        make_dataframe(spark, [(vector,)], "v array<double>")
        .select(*expressions)
        .first()
    )


@pytest.mark.parametrize(
    ("first", "last", "step", "expected"),
    [
        (1, 4, 1, [2, 3, 4, 5]),
        (5, 0, -1, [6, 5, 4, 3, 2, 1]),
        (1, -1, 1, ONE_TO_TEN[1:]),
        (0, 7, 3, [1, 4, 7]),
        (-1, 0, -4, [10, 6, 2]),
        (10, -1, 1, []),
        (0, 10, 1, None),
        (-11, 2, 1, None),
        (5, 1, 1, None),
    ],
)
def test_slice_between_is_inclusive_and_never_truncates(
    spark, first, last, step, expected
):
    assert evaluate_on_vector(
        spark, ONE_TO_TEN, vectors.slice_between("v", first, last, step)
    ) == [expected]


def test_element_supports_positive_and_negative_indices(spark):
    elements = (vectors.element("v", index) for index in (0, -1, 10, -11))
    assert evaluate_on_vector(spark, ONE_TO_TEN, *elements) == [1, 10, None, None]


def test_replace_slice_requires_matching_length(spark):
    assert evaluate_on_vector(
        spark,
        ONE_TO_TEN,
        vectors.replace_slice("v", 1, 4, [1.0, 2.0, 3.0, 4.0]),
        vectors.replace_slice("v", 0, 9, F.reverse("v")),
        vectors.replace_slice("v", 0, 3, F.reverse("v")),
    ) == [[1, 1, 2, 3, 4, 6, 7, 8, 9, 10], ONE_TO_TEN[::-1], None]
    with pytest.raises(ValueError, match="cannot fill"):
        vectors.replace_slice("v", 1, 4, [1.0])


def test_rounding_breaks_ties_upward_and_preserves_large_values(spark):
    functions = (vectors.rounded, vectors.ceilings, vectors.floors, vectors.signs)
    values = [1.2, 0.6, -2.3, -2.5, 1e300, nan]
    assert evaluate_on_vector(
        spark, values, *(function("v") for function in functions)
    ) == [
        [1, 1, -2, -2, 1e300, None],
        [2, 1, -2, -2, 1e300, None],
        [1, 0, -3, -3, 1e300, None],
        [1, 1, -1, -1, 1, None],
    ]


def test_rounding_never_returns_negative_zero(spark):
    results = evaluate_on_vector(
        spark, [-0.2, -0.0], vectors.rounded("v"), vectors.ceilings("v")
    )
    assert not np.signbit(results).any()


def test_is_finite_vector_rejects_incomplete_and_non_finite_vectors(spark):
    cases = [[1.0, 2.0], [1.0], [1.0, None], [nan, 1.0], [1.0, -inf], None]
    df = make_dataframe(spark, enumerate(cases), "id int, v array<double>")
    assert_rows_equal(
        df.filter(~vectors.is_finite_vector("v", 2)).select("id"), zip(range(1, 6))
    )


@pytest.mark.parametrize("width", [3, 40])
def test_weighted_sum_and_squared_distances_match_numpy(spark, width):
    vector, *points = np.random.default_rng(0).normal(size=(3, width))
    dot_product, distances = evaluate_on_vector(
        spark,
        vector,
        vectors.weighted_sum("v", points[0]),
        vectors.squared_distances("v", points),
    )
    assert_allclose(dot_product, vector @ points[0])
    assert_allclose(distances, ((vector - points) ** 2).sum(axis=1))


@pytest.mark.parametrize("length", [0, 1, 15, 16, 100])
def test_binary_search_matches_bisect(spark, length):
    sorted_values = [n // 2 * 3 for n in range(length)]
    count_expr = scalars.count_below(
        scalars.constant_array(sorted_values, "long"), F.col("id"), length
    )
    expected = ((key, bisect.bisect_left(sorted_values, key)) for key in range(-1, 160))
    assert_rows_equal(spark.range(-1, 160).select("id", count_expr), expected)


def test_utc_date_truncates_timestamps_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2025, 6, 30, 23, tzinfo=UTC),
    ]
    dates_df = make_dataframe(spark, zip(timestamps), "t timestamp").select(
        scalars.utc_date("t")
    )
    assert_rows_equal(dates_df, [(date(1969, 12, 31),), (date(2025, 6, 30),)])


def test_words_splits_only_on_ascii_whitespace(spark):
    df = make_dataframe(spark, [(" a\u00a0b \t C\r\nd ",)], "line string")
    assert (
        df.select(text.format_array(text.words("line"))).first()[0] == "[a\u00a0b,C,d]"
    )


def test_random_draws_depend_on_key_and_seed_but_not_partitioning(spark):
    def sample_normal(num_partitions, seed):
        keys_df = spark.range(0, 4000, numPartitions=num_partitions)
        return collect_columns(
            keys_df.withColumn("z", draws.normal(seed, "id")), "id"
        ).z

    assert (sample_normal(1, 5) == sample_normal(7, 5)).all()
    assert_allclose(
        np.cov(sample_normal(2, 5), sample_normal(2, 6)), np.eye(2), atol=0.08
    )


def test_portable_uniform_matches_md5_reference(spark):
    result_df = spark.range(-50, 50).withColumn(
        "low", draws.portable_uniform(11, "id") < 0.6
    )
    assert (
        collect_columns(result_df, "id").low == brute_force.trains(range(-50, 50))
    ).all()
