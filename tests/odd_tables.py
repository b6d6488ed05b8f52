"""Small edge-case tables. All lines, including the malformed ones, are synthetic test data."""

from __future__ import annotations

from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import write_lines, write_table

MAX_INT64 = 2**63 - 1
INVALID_LINES = [
    None,
    "",
    " \t\r",
    "# note",
    "label,x",
    "NaN",
    "1e999",
    "\uff11",
    "1 " * 10_000 + "x",
]


def make_numeric_line(delimiter: str, width: int, *leading_values: object) -> str:
    return delimiter.join(
        map(str, [*leading_values, *[1] * (width - len(leading_values))])
    )


def at(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour, tzinfo=UTC)


LINES = {
    "vector_lines": [
        *(make_numeric_line("\t", 8, n % 3, -n, f"{n}.5E-01") for n in range(9)),
        make_numeric_line("\t", 8, "-0", "-0.0", "0.5e-1") + "\r",
        "  " + make_numeric_line("\t", 8, "+007", ".5", "5."),
        make_numeric_line("\t", 7),
        make_numeric_line("\t", 8, "1e999"),
        make_numeric_line("\t", 8, 1, ""),
        make_numeric_line(" ", 8),
    ],
    "regression_lines": [
        *(f"{n / 4}," + make_numeric_line(" ", 8, *[n / 10] * 8) for n in range(6)),
        "1, " + make_numeric_line(" ", 8),
        "1e999," + make_numeric_line(" ", 8),
        "1," + make_numeric_line(" ", 8, "1d"),
        None,
        None,
    ],
    "class_lines": [
        *(
            f"{3 * (n % 3)}.0," + make_numeric_line(" ", 24, n % 3, n, 0)
            for n in range(14)
        ),
        "-0," + make_numeric_line(" ", 24, 1e6),
        "3," + make_numeric_line(" ", 24, -1),
    ],
    "corpus_lines": [
        *(make_numeric_line(" ", 200, n, 9 - n, 0, 0.5) for n in range(5)),
        make_numeric_line(" ", 200, *[0] * 200),
    ],
    "sparse_lines": [
        *(f"{n % 2} 1:{n % 2 - 0.5} {n + 2}:0.25" for n in range(12)),
        "1",
        "0.0   +003:0  2147483647:-1",
        "2 1:1",
        "1 0:1",
        "1 2:1 2:1",
        "1 3:1 2:1",
        "1 2147483648:1",
        "1 -1:1",
        "1 1:1\t2:1",
    ],
    "isotonic_lines": "1,0|3,-0|0,1,,|2,1.0| 5,2\r|4,3|9,4|,,|1, 2|1,2,3".split("|"),
    "rating_lines": f"1,2,3|+01,2,4.5,|{MAX_INT64},-5,0|{MAX_INT64 + 1},1,1|1.0,2,3|,".split(
        "|"
    ),
    "basket_lines": [
        "b a  a",
        "A a\tb",
        "a b,c \U0001f600 \uff5e",
        "e\u0301 é a\u00a0b",
        "a b",
    ],
}

TABLES = {
    "ratings": [
        *[(1, 1, 10, 4.0, at(6, 30, 23))] * 3,
        (2, 1, 10, 2.5, at(7, 1)),
        (3, 1, 11, 5.0, at(7, 1)),
        (4, 2, 10, 1.0, at(7, 1, 13)),
        (5, 2, 11, nan, None),
        (6, None, 11, 3.0, at(1, 1)),
        (7, 3, None, -1.0, at(12, 31, 23)),
        (8, None, None, None, None),
        (9, MAX_INT64, -MAX_INT64, 1e10, None),
        (10, 2, 12, inf, at(1, 1)),
        (MAX_INT64, 2, 11, -2.0, at(2, 1)),
    ],
    "rating_requests": [
        *((n, 1, 10) for n in (1, 2)),
        *((n, 1, 99) for n in range(10, 50)),
        (6, None, 11),
        (7, None, 12),
        (8, 4, None),
        (MAX_INT64, MAX_INT64, 10),
    ],
    "dense_rows": [
        *(
            (n, [n * j % 5 - 2.5 for j in range(16)], [1.0] * 16, [n, 1, 0], [], [])
            for n in range(6)
        ),
        (10, None, [], None, None, [True]),
        (11, [], [], [], [True], None),
        (
            12,
            [0.0],
            None,
            [1.0],
            [True, False, None] * 3,
            [True] * 3 + [False] * 3 + [None] * 3,
        ),
        (
            13,
            [None, nan, inf, -0.2, 0.49999999999999994],
            [1.0] * 5,
            None,
            [None],
            [True, True],
        ),
        (14, [None], [1.0], None, [], []),
        (15, [1e300, -0.5, 2.5, -2.5, 0.0, 1.0], [0.0] * 7, None, [], []),
    ],
    "matrix_cells": [
        *[(0, 1, "a", -1.5)] * 2,
        (0, 0, "a", -2.0),
        (2, 2, "a", -1.0),
        (2, 0, "a", -0.25),
        (5_000_000_000, 6_000_000_000, "a", -4.0),
        (-1, 0, "a", 9.0),
        (1, 1, "a", nan),
        (1, 1, "A", 9.0),
        (0, 0, "b", 1.0),
        (0, 0, "b", -1.0),
        (3, 1, "b", 2.0),
        (1, 2, "b", 2.0),
        (9, 9, "b", None),
    ],
    "documents": [(1, "a b a\tc"), (2, None), (3, " \n"), (4, "B a\u00a0b\r\nc")],
    "part": [
        (1, "X", 6),
        (2, "x", 10),
        (3, None, 11),
        (4, "X", None),
        (5, "Y", 2**31 - 1),
    ],
    "lineitem": [(1, 1), (1, 1), (1, 2), (1, 4), (2, 3), (3, None), (4, 99), (5, 5)],
}


def write_edge_case_tables(spark: SparkSession, output_dir: Path) -> None:
    for name, lines in LINES.items():
        write_lines(output_dir / f"{name}.parquet", lines + INVALID_LINES)
    for name, rows in TABLES.items():
        write_table(spark, output_dir, name, rows)
