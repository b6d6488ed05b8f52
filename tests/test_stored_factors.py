"""Tests for ALS fits that keep their factors on shared storage."""

from __future__ import annotations

import pytest

from tallframe.linalg import blocks
from tallframe.linalg.keyed import DistributedVectors
from tallframe.models.factorization import AlternatingLeastSquares
from tests.support import assert_rows_equal, make_dataframe, override_limits


@pytest.fixture
def ratings(spark):
    pairs = [
        (2**40 + user, item)
        for user in range(40)
        for item in (-1, user % 7, 7 + user % 11)
    ]
    rows = [(user, item, 1.0 + (user + item) % 5) for user, item in pairs]
    return make_dataframe(spark, rows, "user_id long, item_id long, rating double")


def test_factor_scan_and_join_strategies_produce_same_predictions(
    spark, monkeypatch, ratings
):
    estimator = AlternatingLeastSquares(rank=2, iterations=2)
    expected = estimator.fit(ratings).transform(ratings).collect()
    with override_limits(spark, task_rows=64, broadcast_values=2):
        with monkeypatch.context() as scan_only_patch:
            scan_only_patch.delattr(blocks.RowBlocks, "_joined_pass")
            assert_rows_equal(estimator.fit(ratings).transform(ratings), expected)
        monkeypatch.setattr(blocks, "tasks_can_scan", lambda spark, rows: False)
        assert_rows_equal(estimator.fit(ratings).transform(ratings), expected)


def test_factors_near_broadcast_limit_stay_distributed(spark, tmp_path, ratings):
    estimator = AlternatingLeastSquares(rank=2, iterations=3)
    with override_limits(spark, task_rows=2_000_000, broadcast_values=100):
        model = estimator.fit(ratings)
        loaded_model = model.save_and_reload(spark, str(tmp_path / "model"))
    for factors in (model.users, model.items, loaded_model.users, loaded_model.items):
        assert factors.count * factors.width <= 100 and isinstance(
            factors, DistributedVectors
        )
    assert_rows_equal(
        loaded_model.transform(ratings),
        estimator.fit(ratings).transform(ratings).collect(),
    )
