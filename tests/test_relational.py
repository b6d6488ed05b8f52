"""Tests for joins, aggregations, set operations, sampling and data generators."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallframe.operators import aggregates, generators, joins, sampling, sets
from tallframe.operators.rows import expand_range
from tallframe.operators.skew import UNSHARDED, HotKeys
from tests.support import (
    assert_rows_equal,
    collect_columns,
    make_dataframe,
    max_partition_rows,
    explain_plan,
    settings,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and some keys are null."""
    keys = itertools.cycle([0, 0, 0, 0, None, 1, 2, 3])
    return make_dataframe(
        spark, ((key and n, n) for n, key in zip(range(160), keys)), "key long, a long"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_native_join(spark, skewed, either_plan, how):
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS b")
    joined = joins.lookup_join(skewed, lookup_df, ["key"], how, table_values=200)
    assert_rows_equal(joined, skewed.join(lookup_df, "key", how).collect())


def test_lookup_join_uses_sort_merge_over_broadcast_limit(spark, skewed, tight):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        joined = joins.lookup_join(
            skewed, spark.range(100).toDF("key"), ["key"], table_values=100
        )
        assert "SortMergeJoin" in explain_plan(joined)


def test_left_lookup_join_distributes_null_keys_across_partitions(spark, tight):
    df = spark.range(800).selectExpr("id", "if(id % 10 = 0, id, NULL) AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS b")
    with settings(spark, NO_AUTOMATIC_BROADCAST | NO_PARTITION_COALESCING):
        joined = joins.lookup_join(df, lookup_df, ["key"], "left")
        assert_rows_equal(joined, df.join(lookup_df, "key", "left").collect())
        assert max_partition_rows(joined) < 400


def test_join_local_rows_with_and_without_broadcast(spark, either_plan):
    names = [(1, "one"), (None, "none"), (2, None)]
    joined = joins.join_local_rows(
        spark.range(3), names, "id long, name string", "id", "left"
    )
    assert_rows_equal(joined, [(0, None), (1, "one"), (2, None)])
    assert_rows_equal(joins.join_local_rows(spark.range(3), [], "id long", "id"), [])


def test_many_to_many_join_splits_key_skewed_on_both_sides(spark, skewed, tight):
    right = skewed.union(skewed).toDF("key", "b")
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        joined = joins.many_to_many_join(skewed, right, ["key"])
        assert_rows_equal(joined, skewed.join(right, "key").collect())
        assert max_partition_rows(joined) < joined.count() / 4


def test_salting_distributes_duplicate_rows_across_shards(spark):
    duplicates = spark.range(0, 800, numPartitions=16).selectExpr(
        "if(id = 0, 1, 0) AS key"
    )
    salted = HotKeys.find(duplicates, ["key"], 20).scatter(duplicates, "shard")
    shard_sizes = Counter(map(tuple, salted.collect()))
    assert shard_sizes[1, UNSHARDED] == 1
    assert max(shard_sizes.values()) <= 200


def test_cogroup_keeps_duplicates_and_returns_empty_lists_for_missing_sides(spark):
    schema = "key int, value int"
    sides = {
        "left": make_dataframe(spark, [(1, 3), (1, 1), (1, 3), (2, None)], schema),
        "right": make_dataframe(spark, [(1, 2), (None, 5)], schema),
    }
    expected = [(1, [1, 3, 3], [2]), (2, [], []), (None, [], [5])]
    assert_rows_equal(aggregates.cogroup("key", "value", sides), expected)


def test_pagination_returns_all_hot_key_values_in_order(skewed, tight):
    pages = aggregates.group_values_in_pages(skewed, "key", "a", "a", page_size=7)
    hot_key_pages = [
        row["values"] for row in pages.filter("key = 0").orderBy("page").collect()
    ]
    assert [len(page) for page in hot_key_pages] == [7] * 11 + [3]
    assert sum(hot_key_pages, []) == [n for n in range(160) if n % 8 < 4]


def test_two_level_aggregate_pre_aggregates_by_bucket_column(spark):
    df = make_dataframe(
        spark,
        [(1, 0, 3), (1, 0, 2), (1, 1, 4), (2, 1, 3)],
        "key int, bucket int, v int",
    )
    actual = aggregates.aggregate_in_two_levels(
        df, ["key"], "bucket", F.max("v"), {"sum": F.sum}
    )
    assert_rows_equal(actual, [(1, 7), (2, 3)])


@pytest.mark.parametrize("columns", [3, 150])
def test_count_grid_includes_every_combination(spark, either_plan, columns):
    rows = [(n % 4, n) for n in range(columns)] + [(0, 0), (9, None), (None, -1)]
    counts = Counter(rows)
    row_values = {row for row, _ in rows} - {None}
    expected = (
        (*cell, counts[cell])
        for cell in itertools.product(row_values, range(-1, columns))
    )
    assert_rows_equal(
        aggregates.count_grid(make_dataframe(spark, rows, "r int, c int"), "r", "c"),
        expected,
    )


def test_set_operations_are_null_safe_and_subtract_keeps_duplicates(spark, either_plan):
    left = make_dataframe(spark, zip([1] * 50 + [2, 2, None]), "n int")
    right = make_dataframe(spark, zip([2, None, 3]), "n int")
    assert_rows_equal(sets.subtract(left, right), [(1,)] * 50)
    assert_rows_equal(sets.intersect(left, right), [(2,), (None,)])


@pytest.mark.parametrize("replacement", [True, False])
@pytest.mark.parametrize("size", [4, 60, 300])
def test_sample_exact_is_independent_of_partitioning(spark, size, replacement):
    def collect_sample(df):
        return sorted(sampling.sample_exact(df, "id", size, 1, replacement).collect())

    sample = collect_sample(spark.range(0, 100, numPartitions=1))
    assert sample == collect_sample(spark.range(99, -1, -1, numPartitions=5))
    expected_count = size if replacement else min(size, 100)
    assert [row.draw for row in sample] == list(range(1, expected_count + 1))
    assert replacement or len({row.id for row in sample}) == expected_count


@pytest.mark.parametrize("size", [4, 40])
def test_sample_exact_handles_single_row_and_empty_inputs(spark, size):
    assert sampling.sample_exact(spark.range(1), "id", size, seed=0).count() == size
    assert sampling.sample_exact(spark.range(0), "id", size, seed=0).count() == 0


def test_split_sizes_are_proportional_to_weights(spark):
    splits = spark.range(10_000).withColumn(
        "side", sampling.split_index("id", [1, 0, 3, 6], seed=2)
    )
    fractions = np.bincount(collect_columns(splits, "id").side) / 10_000
    np.testing.assert_allclose(fractions, [0.1, 0, 0.3, 0.6], atol=0.02)


def test_expand_range_skips_descending_ranges(spark):
    starts = make_dataframe(spark, zip([12, 14, 16, 18, 22, None]), "start int")
    assert expand_range(starts, "start", F.lit(20), "n").count() == 24


def test_generators_respect_parameters(spark):
    linear = collect_columns(
        generators.make_linear_points(spark, 41, width=5, noise=0, intercept=2),
        "row_id",
    )
    np.testing.assert_allclose(
        linear.label, np.stack(linear.features) @ linear.weights[0] + 2
    )

    imbalanced = collect_columns(
        generators.make_logistic_points(spark, 200, 2, 50.0, share_of_ones=0.1),
        "row_id",
    )
    assert imbalanced.label.sum() == 20
    assert ((np.stack(imbalanced.features) > 25) == imbalanced.label[:, None]).all()

    clustered = collect_columns(
        generators.make_cluster_points(spark, 10, clusters=2, width=4, spread=0),
        "row_id",
    )
    assert np.stack(clustered.centre).tolist() == [[0] * 4] * 10


def test_lookup_join_salts_key_larger_than_average_partition(spark):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = (
        spark.range(90_000).selectExpr("id AS key", "-id AS value").hint("merge")
    )
    joined = joins.lookup_join(df, lookup_df, ["key"], frame_rows=90_000)
    assert (
        joined.filter("value = -key").select("id").distinct().count()
        == joined.count()
        == 90_000
    )
    assert not joined.sameSemantics(df.join(lookup_df, ["key"]))
    assert joins.lookup_join(df, lookup_df, ["key"]).sameSemantics(
        df.join(lookup_df, ["key"])
    )
