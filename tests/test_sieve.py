"""Tests comparing Bloom filter joins with regular joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallframe.operators.sieve import split_by_bloom_filter, bloom_filter_join
from tests.support import assert_rows_equal, make_dataframe, override_limits

# Broadcast limit that fits one Bloom filter page.
PAGE_SIZE = 512


@pytest.mark.parametrize(
    ("how", "hot_keys"), [("inner", False), ("left", True), ("left_anti", False)]
)
def test_bloom_filter_join_matches_regular_join(spark, how, hot_keys):
    keys = [*range(-50, 200), *[7] * 100, None, None, 2**62]
    left_df = make_dataframe(spark, enumerate(keys), "n long, key long")
    right_df = make_dataframe(
        spark,
        [(key, "x") for key in (-3, 7, 900, None, 2**62)],
        "key long, mark string",
    )
    with override_limits(spark, 16, PAGE_SIZE):
        joined_df = bloom_filter_join(
            left_df, right_df, ["key"], how, 5, PAGE_SIZE + 1, hot_keys
        )
    expected_df = left_df.join(right_df, "key", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows_equal(joined_df, expected_df.collect())


@pytest.mark.parametrize(("pages", "most_wrong"), [(10, 0.01), (1, 0.2), (0, 1.0)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, pages, most_wrong):
    key = F.struct(F.when(F.col("id") % 3 > 0, F.col("id")), -F.col("id")).alias("key")
    df = spark.range(80_000).select("id", key)
    with override_limits(spark, 2000, pages * PAGE_SIZE):
        candidate_df, pruned_df = split_by_bloom_filter(
            df, df.filter("id % 10 = 0"), ["key"], 8000
        )
    n_matches, n_candidates = candidate_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count("*")
    ).first()
    assert (n_matches, n_candidates + pruned_df.count()) == (8000, 80_000)
    assert n_candidates - n_matches <= most_wrong * 72_000


def test_empty_build_side_prunes_all_rows(spark):
    candidate_df, pruned_df = split_by_bloom_filter(
        spark.range(5), spark.range(0), ["id"], 0
    )
    assert (candidate_df.count(), pruned_df.count()) == (0, 5)


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="different types"):
        split_by_bloom_filter(
            spark.range(5), make_dataframe(spark, [(1,)], "id int"), ["id"], 1
        )
