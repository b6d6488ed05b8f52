"""Tests comparing order-dependent operators with Spark window functions on data with one hot key."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallframe.operators.ordering import (
    RANGE_COLUMN,
    Ordering,
    nulls_last,
    with_previous_row,
    with_row_index,
    zip_ordered,
)
from tests.support import assert_rows_equal, make_dataframe, max_partition_rows


@pytest.fixture(scope="module")
def events(spark):
    choose = random.Random(0).choice
    start = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        (
            event_id,
            choose(["hot"] * 6 + [None, "", "é", f"rare {event_id}"]),
            choose([None, *(start + timedelta(microseconds=n) for n in range(20))]),
            choose([None, -0.0, 0.0, 0.5, 0.5, 0.5, -2.0, event_id / 4]),
        )
        for event_id in range(400)
    ]
    return make_dataframe(
        spark, rows, "id long, key string, time timestamp, amount double"
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_index_running_sum_and_lag_match_window_functions(
    events, either_plan, group
):
    ordering = Ordering(events, ["time", "id"], group)
    actual = ordering.arrange().select(
        "id",
        ordering.row_index(),
        ordering.running_sum("amount"),
        ordering.previous("time"),
    )
    window = Window.partitionBy(*group).orderBy("time", "id")
    expected = events.select(
        "id",
        F.row_number().over(window) - 1,
        F.coalesce(F.sum("amount").over(window), F.lit(0.0)),
        F.lag("time").over(window),
    )
    assert_rows_equal(actual, expected.collect())


@pytest.mark.parametrize("group", [[], ["key"]])
def test_mid_ranks_match_window_functions(events, either_plan, group):
    window = Window.partitionBy(*group).orderBy("amount")
    expected = events.withColumn(
        "rank", (F.rank().over(window) + F.count("*").over(window)) / 2
    )
    assert_rows_equal(
        Ordering(events, ["amount"], group).with_mid_rank("rank"), expected.collect()
    )


def test_previous_forward_fills_across_all_null_ranges(spark, tight):
    df = spark.range(200).withColumn("mark", F.when(F.col("id") == 3, "seen"))
    ordering = Ordering(df, ["id"])
    expected = ((n, "seen" if n > 3 else None) for n in range(200))
    assert_rows_equal(
        ordering.arrange().select("id", ordering.previous("mark")), expected
    )


def test_hot_key_is_split_across_partitions(events, tight):
    assert events.filter("key = 'hot'").count() > 200
    assert (
        max_partition_rows(
            Ordering(events, ["id"], ["key"]).arrange().drop(RANGE_COLUMN)
        )
        <= 32
    )


def test_with_row_index_returns_sorted_rows_with_nulls_last(events, tight):
    rows = with_row_index(events, [*nulls_last("key"), "id"]).collect()
    assert [row.row_index for row in rows] == list(range(400))
    assert rows == sorted(
        rows, key=lambda row: (row.key is None, row.key or "", row.id)
    )


def test_with_previous_row_respects_group_boundaries(spark, either_plan):
    df = spark.range(1, 10).withColumn("third", F.ceil(F.col("id") / 3))
    pairs = (
        with_previous_row(df, ["id"], ["id"], ["third"])
        .dropna()
        .select("previous.id", "id")
    )
    assert_rows_equal(pairs, [(1, 2), (2, 3), (4, 5), (5, 6), (7, 8), (8, 9)])


def test_zip_pairs_by_position_and_rejects_unequal_lengths(spark):
    letters = Ordering(make_dataframe(spark, "dbca", "letter string"), ["letter"])
    zipped = zip_ordered(Ordering(spark.range(1, 5), ["id"]), letters)
    assert_rows_equal(zipped, [(0, 1, "a"), (1, 2, "b"), (2, 3, "c"), (3, 4, "d")])
    with pytest.raises(ValueError, match="3 rows with 4"):
        zip_ordered(Ordering(spark.range(3), ["id"]), letters)
