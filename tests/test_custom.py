"""Tests for operators that run user-defined functions and external commands."""

from __future__ import annotations

import itertools
import operator
from collections import deque

import pytest
from pyspark.errors import PythonException

from tallframe.operators import custom
from tallframe.operators.external import pipe_lines
from tests.support import assert_rows_equal, make_dataframe, max_partition_rows


@pytest.fixture(scope="module")
def numbers(spark):
    """Return IDs 0 to 199 with a skewed key that is null except for multiples of ten."""
    return spark.range(200).selectExpr("id", "if(id % 10 = 0, id % 20, NULL) AS key")


def expected_groups_by_key() -> dict[int | None, list[int]]:
    groups = {key: list(range(key, 200, 20)) for key in (0, 10)}
    return groups | {None: [n for n in range(200) if n % 10]}


def test_map_rows_supports_closures(spark):
    names = {1: "one"}
    df = make_dataframe(spark, zip([1, 2**62 + 1, None]), "n long")
    result_df = custom.map_rows(
        df, lambda n: names.get(n, repr(n)), ["n"], "name", "string"
    )
    assert_rows_equal(
        result_df, [(1, "one"), (2**62 + 1, str(2**62 + 1)), (None, "None")]
    )


def test_flat_map_rows_yields_zero_or_more_rows(spark):
    result_df = custom.flat_map_rows(
        spark.range(4), lambda row: zip(range(row.id)), "n int"
    )
    assert_rows_equal(result_df, zip([0, 0, 1, 0, 1, 2]))


@pytest.mark.parametrize("open_states", [1, 1000])
def test_accumulate_supports_grouped_and_global_aggregation(
    numbers, monkeypatch, open_states
):
    monkeypatch.setattr(custom, "_MAX_OPEN_STATES", open_states)
    accumulator = custom.Accumulator(
        create=lambda value: [value],
        add=lambda state, value: [*state, value],
        merge=operator.add,
        finish=lambda state: (sorted(state),),
        schema="members array<long>",
    )
    assert_rows_equal(
        custom.accumulate(numbers, "id", accumulator, ["key"]),
        expected_groups_by_key().items(),
    )
    assert_rows_equal(
        custom.accumulate(numbers, "id", accumulator), [(list(range(200)),)]
    )
    assert_rows_equal(
        custom.accumulate(numbers.filter("id < 0"), "id", accumulator), []
    )


def test_state_spans_entire_group_without_lookback(numbers):
    def compute_running_totals(rows):
        return zip(itertools.accumulate(row.id for row in rows))

    expected = [
        total
        for values in expected_groups_by_key().values()
        for total in itertools.accumulate(values)
    ]
    assert_rows_equal(
        custom.map_sequences(
            numbers, compute_running_totals, "total long", ["id"], ["key"]
        ),
        zip(expected),
    )


@pytest.mark.parametrize("lookback", [0, 1, 40])
def test_lookback_splits_groups_without_changing_results(numbers, tight, lookback):
    def compute_rolling_sums(rows):
        window = deque(maxlen=lookback + 1)
        for row in rows:
            window.append(row.id)
            yield row.id, sum(window)

    schema = "id long, sum long"
    result_df = custom.map_sequences(
        numbers, compute_rolling_sums, schema, ["id"], ["key"], lookback
    )
    expected = [
        (value, sum(values[max(0, index - lookback) : index + 1]))
        for values in expected_groups_by_key().values()
        for index, value in enumerate(values)
    ]
    assert_rows_equal(result_df, expected)
    assert max_partition_rows(result_df) <= 32


def test_piped_command_runs_once_per_partition_and_can_exit_early(spark):
    lines_df = spark.range(0, 900_000, numPartitions=3)
    assert_rows_equal(
        pipe_lines(lines_df, "id", "head -n 1"), zip(["0", "300000", "600000"])
    )


def test_pipe_lines_handles_input_larger_than_pipe_buffer(spark):
    lines_df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "repeat(' é\t', id % 20) AS line"
    )
    assert_rows_equal(pipe_lines(lines_df, "line", ["cat"]), lines_df.collect())


def test_nonzero_exit_status_fails_job(spark):
    with pytest.raises(PythonException, match="exit status 3"):
        pipe_lines(spark.range(3), "id", ["sh", "-c", "cat; exit 3"]).collect()
