"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallframe.storage import store
from tests.llm.corpus import documents, random_text, read_table_rows
from tests.support import assert_rows_equal

BASE_TEXT = random_text(1, 3000)
# This is a fake credential used only for testing.
TEXT_WITH_SECRET = f'{random_text(2, 30)} token = "9f2c4e7a1b8d3f60c5a9e2d74b1f8c036e5a7d29" {random_text(3, 30)}'
ROWS = [
    (1, BASE_TEXT),
    (2, BASE_TEXT.upper()),
    (3, f"{BASE_TEXT} more"),
    (4, TEXT_WITH_SECRET),
    (5, None),
    (6, ""),
    (7, "12345 ???"),
    (8, "完全に別の文字"),
    *[(9, random_text(4, 50))] * 2,
    (None, random_text(5, 50)),
    (10, random_text(6, 30_000)),
]
# Document IDs each stage retains when run on all of ROWS.
EXPECTED_IDS_BY_STAGE = {
    "language_id": [1, 2, 3, 4, 9, 9, None, 10],
    "exact_dedup": [2, 3, 4, 6, 7, 8, 9, None, 10],
    "simhash_near_dedup": [1, 4, 5, 7, 8, 9, None, 10],
    "secret_scan": [doc_id for doc_id, _ in ROWS],
    "best_fit_packing": [doc_id for doc_id, _ in ROWS],
}


def make_documents_with_metadata(spark, rows):
    is_labelled = F.col("doc_id") < 7
    columns = {"lang": F.when(is_labelled, "xx"), "source": F.when(is_labelled, "web")}
    return documents(spark, rows).withColumns(
        columns | {"n_chars": F.length("text").cast("long")}
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    docs = make_documents_with_metadata(spark, ROWS)
    result_df = stage(spark, docs, "")
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert_rows_equal(
        result_df.select("doc_id"),
        [(doc_id,) for doc_id in EXPECTED_IDS_BY_STAGE[name]],
    )
    assert (
        stage(spark, store(make_documents_with_metadata(spark, [])), "").collect() == []
    )


def test_chained_stages_filter_deduplicate_and_redact(spark):
    docs = make_documents_with_metadata(spark, ROWS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""))
    redacted_text = f'{random_text(2, 30)} token = "[SECRET]" {random_text(3, 30)}'
    expected = [ROWS[1], (4, redacted_text), *ROWS[-3:]]
    result_df = docs.select("doc_id", "text", "n_chars", "score")
    assert_rows_equal(
        result_df, [(doc_id, text, len(text), "my score") for doc_id, text in expected]
    )


def test_redacted_texts_can_be_packed_without_materializing(spark):
    redacted_df = corpus_pipeline.redact_secrets(
        spark, store(make_documents_with_metadata(spark, [(4, TEXT_WITH_SECRET)])), ""
    )
    assert_rows_equal(
        corpus_pipeline.pack_sequences(spark, redacted_df, "").select("doc_id"), [(4,)]
    )


def test_full_pipeline_packs_most_documents_without_duplicates(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    packed = corpus_pipeline.run(spark, data_dir).filter("piece = 0").collect()
    assert len({texts[row.doc_id] for row in packed}) == len(packed) > 0.85 * len(texts)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def drop_first_document(spark, docs, sf_dir):
        return docs.filter("doc_id > 1")

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", F.raise_error("interrupted on purpose").cast("string")
        )

    def run_stages(*stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("one", "two"), stages))
        )
        return corpus_pipeline.run_resumable(spark, str(tmp_path), f"{tmp_path}/output")

    writer = make_documents_with_metadata(spark, ROWS[:4]).write.mode("append")
    writer.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="on purpose"):
        run_stages(drop_first_document, failing_stage)
    output_dirs = run_stages(failing_stage, corpus_pipeline.drop_near_copies)
    assert_rows_equal(
        spark.read.parquet(output_dirs["one"]).select("doc_id"), [(2,), (3,), (4,)]
    )
    assert_rows_equal(
        spark.read.parquet(output_dirs["two"]).select("doc_id"), [(2,), (4,)]
    )

    writer.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(FileExistsError, match="was begun for"):
        run_stages(failing_stage, failing_stage)
