"""Tests that corpus queries return the same rows when shuffle output is lost during execution."""

from __future__ import annotations

import time

import pytest

from tallframe.llm import queries
from tests.support import assert_rows_equal, override_limits
from tests.test_recovery import NUM_FAILURES, losing_the_executor


@pytest.mark.parametrize(
    "query",
    [queries.packed_sequences, queries.repeated_passages, queries.archived_pages],
)
def test_results_are_unchanged_by_executor_loss_and_query_plan(spark, data_dir, query):
    start_time = time.monotonic()
    expected = query(spark, data_dir).collect()
    executor_failures = losing_the_executor(
        spark, (time.monotonic() - start_time) / (NUM_FAILURES + 1)
    )
    with override_limits(spark, task_rows=200, broadcast_values=2), executor_failures:
        assert_rows_equal(query(spark, data_dir), expected)
