"""Tests for catalog queries on small tables with hand-computed expected results."""

from __future__ import annotations

from math import nan, sqrt

import pytest

from tallframe.plans import catalog
from tests.support import assert_rows_equal, write_lines, write_table

TABLES = {
    "ratings": [
        (1, 7, 20, 4.0, None),
        (1, 7, 20, 4.0, None),
        (2, 8, 20, 2.25, None),
        (3, None, 21, 1.0, None),
        (4, 7, None, 3.0, None),
        (5, 8, 21, nan, None),
        (6, 9, 22, -1.0, None),
    ],
    "rating_requests": [(1, 7, 20), (2, None, 21), (3, 5, 5)],
    "dense_rows": [
        (1, [1.0, 0.0], [3.0], None, [True, False, None], [None, None, False]),
        (2, [], [2.0], None, [True], [True, False]),
        (3, None, [2.0], None, None, [True]),
    ],
    "matrix_cells": [
        (0, 0, "a", 1.0),
        (0, 0, "a", 2.0),
        (0, 1, "a", -4.0),
        (1, 1, "a", 0.5),
        (-1, 0, "a", 9.0),
        (0, 0, "b", 3.0),
        (1, 1, "b", 2.0),
        (2, 0, "b", -1.0),
        (2, 2, "b", nan),
    ],
}
PAIRS = [(7, 20), (8, 20), (None, 21), (7, None), (8, 21), (9, 22), (5, 5)]
EXPECTED_RESULTS = {
    "project_and_filter": [
        (1, "20:7", 4, 8, 0.75, 1, 2),
        (1, "20:7", 4, 8, 0.75, 1, 2),
        (2, "20:8", 2, 4.5, 0.3125, 0.5625, 1.5),
        (3, None, 1, 2, 0, 4, 1),
    ],
    "sum_count_by_key": [
        (20, 10.25, 3, 41 / 12),
        (21, 1, 1, 1),
        (22, -1, 1, -1),
        (None, 3, 1, 3),
    ],
    "global_totals": [(7, 6, 2, 13.25, 48.0625, 53 / 24)],
    "union_pairs": [*PAIRS, (7, 20), (7, 20), (None, 21)],
    "distinct_pairs": PAIRS,
    "vector_concat": [(1, [1, 0, 3], 3), (2, [2], 1), (3, None, None)],
    "vector_logic": [
        (1, [None, False, False], [True, None, None], [False, True, None], True, False),
        (2, None, None, [False], False, True),
        (3, None, None, None, None, None),
    ],
    "matrix_sums": [
        ("row", 0, -1),
        ("row", 1, 0.5),
        ("column", 0, 3),
        ("column", 1, -3.5),
        ("total", -1, -0.5),
    ],
    "matrix_elementwise": [
        (0, 0, 6, 9, 1, 8, False, True),
        (0, 1, -4, 0, None, -6, True, False),
        (1, 1, 2.5, 1, 0.25, 3, True, False),
        (2, 0, -1, 0, 0, 2, False, False),
    ],
    "sparse_column_summary": [
        (1, 2, 0, 4, 2, 4, 6, sqrt(20)),
        (3, 1, -3, 0, -1, 3, 3, 3),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(spark, path, name, rows)
    write_lines(
        path / "sparse_lines.parquet", ["1 1:2 3:-3", "0 1:4 3:0", "1", "a header"]
    )
    return str(path)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, folder, name):
    assert_rows_equal(catalog()[name].run(spark, folder), EXPECTED_RESULTS[name])
