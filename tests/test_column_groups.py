"""Tests for column-grouped matrix products: parity with tiled products, and memory usage."""

from __future__ import annotations

import tracemalloc
from functools import partial
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallframe.linalg import products, similarity
from tallframe.linalg.column_groups import multiply_group
from tallframe.side_tables import SideTable
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    override_limits,
    explain_plan,
)

CELL_SCHEMA = "row_idx long, col_idx long, cell_value double"


@pytest.mark.parametrize("task_rows", [16, 64])
@pytest.mark.parametrize(
    "cosines", [similarity.column_cosines, partial(similarity.nearest_columns, count=3)]
)
def test_grouped_plan_matches_tiled_without_replicating_rows(
    spark, monkeypatch, cosines, task_rows
):
    rng = np.random.default_rng(1)
    x = rng.integers(-3, 4, (40, 24)) * (rng.random((40, 24)) < 0.12)
    x[:, 0], x[0], x[:, 5] = rng.integers(1, 4, 40), 1, x[:, 4]
    rows = [
        (row - 9, 2**60 + column, float(x[row, column]))
        for row, column in zip(*x.nonzero())
    ]
    cells_df = make_dataframe(spark, rows, CELL_SCHEMA)
    with override_limits(spark, task_rows):
        grouped_df = cosines(cells_df)
        monkeypatch.setattr(products, "tasks_can_scan", lambda spark, rows: False)
        tiled_df = cosines(cells_df)
    assert "FlatMapGroups" in explain_plan(
        tiled_df
    ) and "FlatMapGroups" not in explain_plan(grouped_df)
    assert_rows_equal(grouped_df, tiled_df.collect())


def test_peak_task_memory_does_not_grow_with_group_count(tmp_path):
    rng = np.random.default_rng(0)
    groups = []
    peak_bytes = []
    for group_id in range(20):
        columns = 500 * group_id + rng.integers(0, 500, 50_000)
        path = tmp_path / str(group_id)
        cells = [np.arange(50_000) // 2, columns, rng.random(50_000)]
        pq.write_table(pa.table(cells, ["row_idx", "col_idx", "cell_value"]), path)
        groups.append(SideTable((path.as_uri(),)))
    for num_groups in (2, 20):
        tracemalloc.start()
        assert sum(map(len, multiply_group(groups[0], groups[:num_groups], 10))) == 5000
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


def make_dense_cells(num_rows: int, num_columns: int) -> list[tuple]:
    x = np.random.default_rng(5).integers(1, 6, (num_rows, num_columns))
    return [(row, column, float(value)) for (row, column), value in np.ndenumerate(x)]


def test_nearest_columns_shuffles_raw_cells_without_join(spark, monkeypatch):
    grouped_products_spy = Mock(wraps=products.grouped_products)
    monkeypatch.setattr(products, "grouped_products", grouped_products_spy)
    with override_limits(spark, task_rows=16, broadcast_values=2):
        similarity.nearest_columns(
            make_dataframe(spark, make_dense_cells(8, 6), CELL_SCHEMA), 2
        )
    captured_df = grouped_products_spy.call_args.args[0]
    assert "Join" not in explain_plan(captured_df)
    assert_rows_equal(captured_df, make_dense_cells(8, 6))


def test_grouped_normalization_matches_tiled_for_edge_case_columns(spark):
    edge_cases = [
        (None, 3.0),
        (np.nan, 3.0),
        (np.inf, 3.0),
        (0.0, 0.0),
        (1e-200, 1e-200),
        (1e200, 1.0),
    ]
    rows = [
        (9 * row, 10 + n, pair[1 - row])
        for n, pair in enumerate(edge_cases)
        for row in (0, 1)
    ]
    cells_df = make_dataframe(
        spark, make_dense_cells(6, 4) + make_dense_cells(1, 4) + rows, CELL_SCHEMA
    )
    tiled_df = similarity.nearest_columns(cells_df, 10)
    with override_limits(spark, task_rows=16):
        grouped_df = similarity.nearest_columns(cells_df, 10)
    assert "FlatMapGroups" in explain_plan(
        tiled_df
    ) and "FlatMapGroups" not in explain_plan(grouped_df)
    assert_rows_equal(grouped_df, tiled_df.collect())


@pytest.mark.parametrize("task_rows", [16, 1000])
def test_nearest_columns_does_not_profile_or_replicate_wide_rows(
    spark, monkeypatch, task_rows
):
    cells_df = make_dataframe(
        spark, make_dense_cells(8, 6) + make_dense_cells(1, 6), CELL_SCHEMA
    )
    tiled_df = similarity.nearest_columns(cells_df, 2)
    monkeypatch.setattr(
        products._RowSizeProfile, "of", Mock(side_effect=AssertionError)
    )
    with override_limits(spark, task_rows):
        grouped_df = similarity.nearest_columns(cells_df, 2)
    assert "FlatMapGroups" in explain_plan(
        tiled_df
    ) and "FlatMapGroups" not in explain_plan(grouped_df)
    assert_rows_equal(grouped_df, tiled_df.collect())


@pytest.mark.parametrize(
    ("more_cells", "task_rows"),
    [
        pytest.param([(None, 0, 1.0), (None, 1, 2.0)], 1000, id="row without an id"),
        pytest.param([(0, 9, 1e-200)], 1000, id="column of length 0"),
        pytest.param(make_dense_cells(600, 6)[48:], 64, id="crowded column"),
    ],
)
def test_nearest_columns_falls_back_to_tiles_for_edge_cases(
    spark, monkeypatch, more_cells, task_rows
):
    cells_df = make_dataframe(spark, make_dense_cells(8, 6) + more_cells, CELL_SCHEMA)
    single_tile_rows = similarity.nearest_columns(cells_df, 10).collect()
    monkeypatch.setattr(products, "grouped_products", Mock(side_effect=AssertionError))
    with override_limits(spark, task_rows):
        assert_rows_equal(similarity.nearest_columns(cells_df, 10), single_tile_rows)


def test_grouped_plan_ranks_neighbours_without_shuffle(spark):
    rows = [(row, column, 1.0) for row in range(6) for column in (7, 3, 5, 9)] + [
        (6, 1, 2.0)
    ]
    with override_limits(spark, task_rows=16):
        result_df = similarity.nearest_columns(
            make_dataframe(spark, rows, CELL_SCHEMA), 2
        )
    assert "Exchange" not in explain_plan(result_df)
    nearest = {3: (5, 7), 5: (3, 7), 7: (3, 5), 9: (3, 5)}
    assert_rows_equal(
        result_df,
        [(a, b, 6, 1.0, n) for a in nearest for n, b in enumerate(nearest[a], 1)],
    )
