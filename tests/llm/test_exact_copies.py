"""Tests for exact deduplication, using a group-by on the full text as the reference."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallframe.llm.exact_copies import ExactDeduplicator
from tallframe.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_matches_sql, assert_rows_equal

LONG = random_text(1, 300)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *enumerate(
        [LONG, LONG.upper(), LONG[:-1] + "?", "?" + LONG[1:], "É", "é", "b\0", "b"], 20
    ),
    *((100 + n, f"{LONG[:90]}{n % 25:02}{LONG[90:200]}") for n in range(60)),
    *[(200, "twice"), (200, "twice"), (201, "one id"), (201, "two texts")],
    *[(None, "twice"), (None, "no id")],
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        keep_id = max((n for n in ids if n is not None), default=None)
        yield from ((n, keep_id, len(ids), n == keep_id) for n in ids)


@pytest.mark.parametrize("chunk_bytes", [7, 65_536])
def test_combined_chunk_hashes_equal_full_text_hash(spark, chunk_bytes):
    deduplicator = ExactDeduplicator(chunk_bytes=chunk_bytes)
    actual = deduplicator.fingerprints(documents(spark, ROWS)).select(
        "row.doc_id", "fingerprint"
    )
    expected = [
        (n, int.from_bytes((text or "").encode(), "little") % deduplicator.modulus)
        for n, text in ROWS
    ]
    assert_rows_equal(actual, expected)


def test_groups_edge_case_rows_by_text(spark, either_plan):
    marked = ExactDeduplicator(ignore_case=True, chunk_bytes=64).mark(
        documents(spark, ROWS)
    )
    assert_rows_equal(marked, reference_exact_dedup(ROWS))


def test_text_comparison_resolves_fingerprint_collisions(spark):
    marked = ExactDeduplicator(ignore_case=True, chunk_bytes=64, modulus=2).mark(
        documents(spark, ROWS)
    )
    assert_rows_equal(marked, reference_exact_dedup(ROWS))


def test_drop_keeps_one_complete_row_per_text(spark, either_plan):
    large_text = "huge " * 600_000
    rows = [*ROWS, (300, large_text), (301, large_text), (302, large_text + ".")]
    docs = documents(spark, rows)
    deduplicated = ExactDeduplicator().drop(docs)
    assert deduplicated.columns == docs.columns
    actual = deduplicated.select(
        "doc_id", F.coalesce("text", F.lit("")), "kept"
    ).collect()
    assert sorted(text for _, text, _ in actual) == sorted(
        {text or "" for _, text in rows}
    )
    assert {(301, large_text, "my kept"), (200, "twice", "my kept")} <= set(
        map(tuple, actual)
    )


def test_empty_table_returns_no_rows(spark):
    assert ExactDeduplicator().mark(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, data_dir), EXACT_DUPLICATE_GROUPS_SQL, data_dir
    )
