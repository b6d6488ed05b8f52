"""Tests for the association rules job: input scan count and handling of duplicate and blank lines."""

from __future__ import annotations

import pytest

from tallframe.jobs import discovery
from tallframe.sources.ingest import ParsedLines
from tallframe.sources.reports import read_json, read_tsv
from tests.support import assert_rows_equal, write_lines

# Five baskets (including a duplicate line and a duplicate item) and three null or blank lines.
LINES = ["a b", "a b", "b a a", " b  a ", "a", None, "", " \t"]


def test_parsed_baskets_are_read_once(spark, tmp_path, monkeypatch, either_plan):
    rows_read = spark.sparkContext.accumulator(0)
    original_getter = ParsedLines.rows.fget

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def get_instrumented_rows(parsed_lines):
        df = original_getter(parsed_lines)
        return df.mapInArrow(count_batch_rows, df.schema)

    monkeypatch.setattr(ParsedLines, "rows", property(get_instrumented_rows))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    input_path = write_lines(tmp_path / "lines.parquet", LINES)
    assert discovery.rules(spark, input_path, str(tmp_path / "out")).count() == 1
    assert rows_read.value == 5
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_counts_duplicate_lines_and_ignores_blank_lines(spark, tmp_path, either_plan):
    input_path = write_lines(tmp_path / "lines.parquet", LINES)
    output_path = str(tmp_path / "out")
    assert_rows_equal(
        discovery.rules(spark, input_path, output_path), [(5, "b", 1, 0.8, 1.0)]
    )
    schema = (
        "antecedent string, item string, support double, confidence double, lift double"
    )
    expected = [("a", "b", 0.8, 0.8, 1.0), ("b", "a", 0.8, 1.0, 1.0)]
    assert_rows_equal(read_tsv(spark, f"{output_path}/rules", schema), expected)
    assert read_json(spark, f"{output_path}/summary.json") == {"rules": 2}


@pytest.mark.parametrize("lines", [[], [None, " "], ["a", "b"]])
def test_returns_no_suggestions_without_rules(spark, tmp_path, lines):
    input_path = write_lines(tmp_path / "lines.parquet", lines)
    assert_rows_equal(discovery.rules(spark, input_path, str(tmp_path / "out")), [])
