"""Fuzz tests comparing the line formats with token-based reference parsers on corrupted lines.

All input lines are synthetic.
"""

from __future__ import annotations

import math
import random

import pytest

from tallframe.sources import formats
from tests.support import assert_rows_equal, make_dataframe


def parse_decimal(token: str) -> float:
    if not set(token) <= set("0123456789+-.eE") or not math.isfinite(float(token)):
        raise ValueError(token)
    return float(token)


def parse_integer(token: str, min_value: int, max_value: int) -> int:
    if (
        not set(token) <= set("0123456789+-")
        or not min_value <= int(token) <= max_value
    ):
        raise ValueError(token)
    return int(token)


def read_labeled(text: str) -> tuple:
    label, features = text.split(",")
    first, second = features.split(" ")
    return parse_decimal(label), [parse_decimal(first), parse_decimal(second)]


def read_sparse(text: str) -> tuple:
    label, *pairs = filter(None, text.split(" "))
    pairs = [pair.split(":") for pair in pairs]
    indices = [parse_integer(index, 1, 2**31 - 1) - 1 for index, _ in pairs]
    if indices != sorted(set(indices)):
        raise ValueError(text)
    return parse_decimal(label), indices, [parse_decimal(value) for _, value in pairs]


def read_rating(text: str) -> tuple:
    user, item, rating = text.rstrip(",").split(",")
    return *(
        parse_integer(token, -(2**63), 2**63 - 1) for token in (user, item)
    ), parse_decimal(rating)


def corrupt_line(line: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        position = rng.randrange(len(line) + 1)
        insertion = rng.choice(
            [*"0019+-.eE,: \t\r\n#dx\u2212\u0663 ", "", "NaN", "e999"]
        )
        line = line[:position] + insertion + line[position + rng.randint(0, 1) :]
    return line


@pytest.mark.parametrize(
    ("line_format", "read", "sound"),
    [
        (formats.LabeledPoints(2), read_labeled, "1.5,-20 3e2"),
        (formats.SparsePoints(), read_sparse, "1 2:0.5 11:-3 214748364:1"),
        (formats.Ratings(), read_rating, "922337203685477580,-17,4.5"),
    ],
)
def test_line_format_matches_reference_parser(spark, line_format, read, sound):
    rng = random.Random(0)
    lines = [(line_id, corrupt_line(sound, rng)) for line_id in range(4000)]
    expected = []
    for line_id, line in lines:
        try:
            expected.append((line_id, *read(line.strip(" \t\r\n"))))
        except ValueError:
            continue
    assert 200 < len(expected) < 3800
    assert_rows_equal(
        line_format.usable(make_dataframe(spark, lines, "line_id long, line string")),
        expected,
    )
