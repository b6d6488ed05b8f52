"""Tests comparing in-task aggregation of neighbour scores with the join-and-shuffle plan."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallframe.linalg import tallies
from tallframe.models import item_neighbours
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    override_limits,
    explain_plan,
)

RATING_SCHEMA = "user_id long, item_id long, rating double"


def test_in_task_aggregation_matches_join_plan_without_explode(
    spark, monkeypatch, either_plan
):
    rng = np.random.default_rng(3)
    x = rng.integers(1, 3, (30, 25)) * (rng.random((30, 25)) < 0.15)
    x[:, 0], x[0], x[:, 5], x[:, 6] = 1, 2, x[:, 4], x[:, 4]
    rows = [
        (user - 3, 2**60 + item, float(x[user, item]))
        for user, item in zip(*x.nonzero())
    ]
    rows += [(99, -1, 4.0), (None, 2**60, 2.0)]
    ratings_df = make_dataframe(spark, rows, RATING_SCHEMA)
    in_task_df = item_neighbours.recommend_by_neighbours(
        ratings_df, neighbours=6, count=2
    )
    monkeypatch.setattr(item_neighbours, "tasks_can_scan", lambda spark, rows: False)
    joined_df = item_neighbours.recommend_by_neighbours(
        ratings_df, neighbours=6, count=2
    )
    assert "Generate" in explain_plan(joined_df) and "Generate" not in explain_plan(
        in_task_df
    )
    assert_rows_equal(in_task_df, joined_df.collect())


def test_scores_are_ranked_without_second_shuffle(spark):
    rows = [(1, item, 1.0) for item in (9, 7, 8, 5)] + [(None, 5, 2.0), (None, 5, 2.0)]
    with override_limits(spark, task_rows=16):
        result_df = item_neighbours.recommend_by_neighbours(
            make_dataframe(spark, rows, RATING_SCHEMA), count=2
        )
    assert_rows_equal(result_df, [(None, 1, 7, 4 / 3, 2), (None, 2, 8, 4 / 3, 2)])
    assert explain_plan(result_df.select("*"), "simple").count("Exchange") == 1


@pytest.mark.parametrize("rows", [[], [(1, 5, 2.0), (1, 6, 3.0)]])
def test_users_without_candidates_are_omitted(spark, rows):
    assert_rows_equal(
        item_neighbours.recommend_by_neighbours(
            make_dataframe(spark, rows, RATING_SCHEMA)
        ),
        [],
    )


def test_in_task_ranking_matches_spark_for_rounding_ties_and_extreme_values(spark):
    rng = np.random.default_rng(4)
    midpoints = (np.floor(10 ** rng.uniform(0, 17, 300)) + 0.5) / 1e9
    near_midpoints = [
        midpoints,
        np.nextafter(midpoints, 0),
        np.nextafter(midpoints, np.inf),
        midpoints + 4e-10,
    ]
    scores = np.concatenate(
        [*near_midpoints, -midpoints, [0.0, -0.0, 1e300, 2e300, np.inf, np.nan, np.nan]]
    )
    ids = rng.permutation(len(scores))
    scores_df = make_dataframe(spark, zip(ids, scores), "id long, score double")
    expected = scores_df.orderBy(
        -F.round("score", tallies.RANK_DECIMALS), "id"
    ).collect()
    order, _ = tallies.rank_within_groups(np.zeros_like(ids), scores, ids)
    assert ids[order].tolist() == [row.id for row in expected]
