"""Tests for reading and parsing lines and writing reports. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import os
from datetime import UTC, datetime
from math import inf

import pytest
from pyspark.errors import AnalysisException

from tallframe.errors import MalformedInput
from tallframe.sources import formats
from tallframe.sources.ingest import ingest
from tallframe.sources.lines import count_lines, read_lines
from tallframe.sources.reports import read_tsv, write_tsv
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    explain_plan,
    settings,
    write_lines,
)


def test_count_lines_handles_all_line_endings_without_extra_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"x\n\nx\r\n y\rz")
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "b.txt.gz").write_bytes(gzip.compress("é\n".encode()))
    expected = [("x", 2), ("", 1), (" y", 1), ("z", 1), ("é", 1)]
    assert_rows_equal(count_lines(spark, str(tmp_path)), expected)


def test_paths_may_be_relative_absolute_or_uris(spark, tmp_path):
    file = tmp_path / "a.txt"
    file.write_text("x\n")
    for path in (os.path.relpath(file), str(file), file.as_uri(), f"{tmp_path}/*.txt"):
        assert_rows_equal(count_lines(spark, path), [("x", 1)])


@pytest.mark.parametrize("split_bytes", [40, 1_000_000])
def test_line_ids_are_independent_of_split_size(
    spark, tmp_path, either_plan, split_bytes
):
    expected = []
    for name, n_lines in (("a.txt", 70), ("b.txt", 1), ("c.txt", 30)):
        lines = [f"{n * 7 % 10}" * 3 for n in range(n_lines)]
        (tmp_path / name).write_text("\n".join(lines))
        expected += [
            (len(expected) + n + 1, name, line) for n, line in enumerate(lines)
        ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(read_lines(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("line_format", "line", "expected"),
    [
        (formats.DenseVectors(3, " "), " 1 -.5 2E1\r", ("ok", [1, -0.5, 20])),
        (formats.DenseVectors(2, "|"), "1|2", ("ok", [1, 2])),
        (formats.DenseVectors(2), "1\t0x1p3", ("malformed", None)),
        (formats.DenseVectors(2), "1\n\t2", ("malformed", None)),
        (formats.DenseVectors(1, non_negative=True), "-1", ("malformed", None)),
        (formats.LabeledPoints(2), "3,1 2", ("ok", 3, [1, 2])),
        (formats.LabeledPoints(2), "3,1  2", ("malformed", None, None)),
        (formats.SparsePoints(), "-1  02:0 7:1e-1", ("ok", -1, [1, 6], [0, 0.1])),
        (formats.SparsePoints(), "# 1 1:1", ("blank", None, None, None)),
        (formats.SparsePoints(), "1 1:1 2147483648:1", ("malformed", None, None, None)),
        (formats.SparsePoints(labels=(0, 1)), "-0", ("ok", 0, [], [])),
        (formats.SparsePoints(labels=(0, 1)), "2 1:1", ("rejected", None, None, None)),
        (
            formats.Ratings(),
            "0" * 30 + "5000000000,-2,3.5,,",
            ("ok", 5_000_000_000, -2, 3.5),
        ),
        (formats.Ratings(), "1,2,3 ,", ("malformed", None, None, None)),
        (formats.WeightedPoints(), ",,", ("blank", None, None, None)),
        (formats.Baskets(), "b  a\nc b", ("ok", 3, ["a\nc", "b"])),
    ],
)
def test_parses_single_line(spark, line_format, line, expected):
    assert_rows_equal(
        line_format.parse(make_dataframe(spark, [(line,)], "line string")).drop("line"),
        [expected],
    )


def test_parses_long_lines_without_truncation(spark):
    line = "1 " + " ".join(f"{index}:0.5" for index in range(1, 50_001))
    parsed_df = formats.SparsePoints().parse(
        make_dataframe(spark, [(line,), (line + ":",)], "line string")
    )
    sizes_df = parsed_df.selectExpr("status", "array_size(indices)")
    assert_rows_equal(sizes_df, [("ok", 50_000), ("malformed", None)])


def test_filtering_valid_lines_parses_each_line_once(spark, tmp_path):
    lines_df = read_lines(spark, write_lines(tmp_path / "lines.parquet", ["1 1:1"]))
    points_df = formats.SparsePoints().usable(lines_df)
    assert (
        explain_plan(
            points_df.filter("label = 1").selectExpr("explode(entries)")
        ).count("RLIKE")
        == 1
    )


def test_ingest_infers_width_and_quarantines_invalid_lines(spark, tmp_path):
    (tmp_path / "in.txt").write_text("x\ty\n1\t2\n\n3\n4\t5\n")
    result = ingest(
        spark, str(tmp_path / "in.txt"), str(tmp_path / "out"), formats.DenseVectors()
    )
    assert_rows_equal(result.rows, [(2, [1, 2]), (5, [4, 5])])
    invalid_lines = [(1, "x\ty", "malformed"), (3, "", "blank"), (4, "3", "malformed")]
    assert_rows_equal(result.quarantine, [("in.txt", *line) for line in invalid_lines])
    assert spark.read.parquet(str(tmp_path / "out" / "status=ok")).count() == 2


def test_strict_ingest_accepts_blank_lines_but_not_malformed_ones(spark, tmp_path):
    valid_path = write_lines(tmp_path / "good.parquet", ["1,2", "", None])
    malformed_path = write_lines(tmp_path / "bad.parquet", ["1,2", "1;2"])
    ingest(
        spark, valid_path, str(tmp_path / "a"), formats.WeightedPoints(), strict=True
    )
    with pytest.raises(MalformedInput, match="line 2 "):
        ingest(
            spark,
            malformed_path,
            str(tmp_path / "b"),
            formats.WeightedPoints(),
            strict=True,
        )


def test_ingest_does_not_overwrite_existing_output(spark, tmp_path):
    source = write_lines(tmp_path / "lines.parquet", ["1,2"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest(spark, source, str(tmp_path), formats.WeightedPoints())


def test_tsv_round_trip_preserves_values_except_infinity(spark, tmp_path):
    schema = "id long, text string, number double, time timestamp"
    rows = [
        (
            2**63 - 1,
            ' a\t"b"\\\nc ',
            0.1 + 0.2,
            datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=UTC),
        ),
        (2, "", 5e-324, None),
        (3, None, None, None),
    ]
    write_tsv(
        make_dataframe(spark, [*rows, (4, "text", inf, None)], schema),
        str(tmp_path / "report"),
    )
    expected_df = make_dataframe(spark, [*rows, (4, "text", None, None)], schema)
    actual_df = read_tsv(spark, str(tmp_path / "report"), schema)
    assert set(actual_df.collect()) == set(expected_df.collect())
