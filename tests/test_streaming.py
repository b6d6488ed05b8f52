"""Tests for streaming query restarts and failure recovery. The malformed lines are synthetic."""

from __future__ import annotations

from itertools import count
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallframe.linalg.keyed import LocalVectors
from tallframe.models.multiclass import ClassScorer
from tallframe.sources.tables import SCHEMAS
from tallframe.storage import VersionedDirectory
from tallframe.streaming import scoring, totals
from tallframe.streaming.current_table import MergeOnReadTable
from tallframe.streaming.files import TriggerConfig, await_all
from tests.support import assert_rows_equal, make_dataframe

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def paths(tmp_path, inbox):
    return str(inbox), str(tmp_path / "output"), str(tmp_path / "progress")


def write_ratings_file(spark, path, *ratings):
    rows = [
        (rating_id, None, item, rating, None) for rating_id, item, rating in ratings
    ]
    pq.write_table(make_dataframe(spark, rows, SCHEMAS["ratings"]).toArrow(), path)


def test_deduplicates_ratings_across_batches_and_restarts(spark, inbox, paths):
    write_ratings_file(spark, inbox / "a", (1, 10, 4.0), (1, 10, 4.0), (2, 11, 1.0))
    write_ratings_file(spark, inbox / "b", (1, 10, 4.0), (3, 10, 2.0), (4, None, 2.0))
    await_all(totals.track_item_totals(spark, *paths, ONE_FILE_PER_BATCH))
    write_ratings_file(spark, inbox / "c", (2, 11, 1.0), (5, 10, 3.0), (6, 12, None))
    await_all(totals.track_item_totals(spark, *paths, ONE_FILE_PER_BATCH))
    assert_rows_equal(
        totals.item_totals_table(spark, paths[1]).read(), [(10, 3, 9, 3), (11, 1, 1, 1)]
    )


def test_replay_of_written_but_uncommitted_batch_is_idempotent(spark, inbox, paths):
    original_publish = VersionedDirectory.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("interrupted on purpose")

    write_ratings_file(spark, inbox / "a", (1, 10, 4.0), (2, 11, 1.0))
    await_all(totals.track_item_totals(spark, *paths))
    write_ratings_file(spark, inbox / "b", (3, 10, 2.0))
    failure_patch = patch.object(VersionedDirectory, "publish", publish_then_fail)
    with failure_patch, pytest.raises(StreamingQueryException):
        await_all(totals.track_item_totals(spark, *paths))
    await_all(totals.track_item_totals(spark, *paths))
    write_ratings_file(spark, inbox / "c", (3, 10, 2.0))
    await_all(totals.track_item_totals(spark, *paths))
    assert_rows_equal(
        totals.item_totals_table(spark, paths[1]).read(), [(10, 2, 6, 3), (11, 1, 1, 1)]
    )


def test_upsert_rejects_batches_after_checkpoint_reset(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), "id long, value long", ["id"])
    table.upsert(spark.range(2).selectExpr("id", "id AS value"), batch_id=5)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(table.read(), batch_id=0)


def test_small_upsert_writes_only_changes_and_expires_old_versions(spark, tmp_path):
    def open_table():
        return MergeOnReadTable(
            spark, str(tmp_path), "id long, value long", ["id"], compact_every=2
        )

    open_table().upsert(spark.range(1000).selectExpr("id", "0L AS value"), batch_id=0)
    table = open_table()
    for batch_id in range(1, 12):
        table.upsert(
            make_dataframe(spark, [(batch_id % 3, batch_id)], "id long, value long"),
            batch_id,
        )
    assert_rows_equal(
        table.read().filter("value > 0 OR id = 999"),
        [(0, 9), (1, 10), (2, 11), (999, 0)],
    )
    assert spark.read.parquet(f"{tmp_path}/changes/version-11-*").count() == 1
    assert len(list(tmp_path.glob("*/version-*"))) == 7
    assert [path.split("-")[-2] for path in table.superseded()] == [
        "0",
        "5",
        "7",
        "8",
        "9",
    ]


def test_column_summary_includes_late_arriving_files(spark, inbox, paths):
    for name, text in (("b.txt", "1\t-2\nx\ty\n"), ("a.txt", "3\t-2\n5\t-2\n7\n")):
        (inbox / name).write_text(text)
        await_all(totals.track_column_summary(spark, *paths, width=2))
    expected = [(0, 3, 1, 5, 3, 4, 9, 35**0.5), (1, 3, -2, -2, -2, 0, 6, 12**0.5)]
    assert_rows_equal(totals.column_summary_table(spark, paths[1]).read(), expected)
    quarantine_df = totals.read_quarantine(spark, paths[1]).select("file_name", "line")
    assert_rows_equal(quarantine_df, [("b.txt", "x\ty"), ("a.txt", "7")])


@pytest.mark.parametrize("completed_writes", [1, 2])
def test_column_summary_counts_lines_exactly_once_after_failure(
    spark, inbox, paths, completed_writes
):
    original_publish = VersionedDirectory.publish
    write_counter = count(1)

    def publish_then_fail(*args):
        original_publish(*args)
        if next(write_counter) == completed_writes:
            raise OSError("interrupted on purpose")

    def write_and_process_file(name, text):
        (inbox / name).write_text(text)
        await_all(totals.track_column_summary(spark, *paths, width=1))

    assert totals.read_quarantine(spark, paths[1]).collect() == []
    write_and_process_file("a.txt", "1000000001\n")
    failure_patch = patch.object(VersionedDirectory, "publish", publish_then_fail)
    with failure_patch, pytest.raises(StreamingQueryException):
        write_and_process_file("b.txt", "1000000003\nx\n1000000005\n")
    write_and_process_file("c.txt", "y\n")
    summary_df = totals.column_summary_table(spark, paths[1]).read()
    assert_rows_equal(
        summary_df.select("n_lines", "mean_value", "variance"), [(3, 1_000_000_003, 4)]
    )
    assert_rows_equal(
        totals.read_quarantine(spark, paths[1]).select("line"), [("x",), ("y",)]
    )


def test_each_line_is_scored_or_quarantined_exactly_once(spark, tmp_path, inbox, paths):
    model_path = str(tmp_path / "model")
    weights = LocalVectors(spark, np.arange(2), np.eye(2))
    ClassScorer(np.array([3.0, 7.0]), np.zeros(2), weights).save(spark, model_path)
    for name, text in (("a.txt", "3,5 1\n3,-1 1\n"), ("b.txt", "3,0 2\n3,5 1\n")):
        (inbox / name).write_text(text)
        await_all(scoring.score_lines(spark, *paths, model_path))
    predictions_df = scoring.read_predictions(spark, paths[1]).drop("line_id")
    expected = [
        ("a.txt", "3,5 1", 3, 3, 5),
        ("b.txt", "3,0 2", 3, 7, 2),
        ("b.txt", "3,5 1", 3, 3, 5),
    ]
    assert_rows_equal(predictions_df, expected)
    quarantine_df = spark.read.parquet(paths[1]).filter("status != 'ok'")
    assert_rows_equal(quarantine_df.select("file_name", "line"), [("a.txt", "3,-1 1")])
