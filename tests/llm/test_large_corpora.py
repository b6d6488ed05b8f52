"""Tests that results are unchanged when only a Bloom filter of the join keys can be broadcast."""

from __future__ import annotations

import pytest

from tallframe.llm import queries
from tallframe.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_rows_equal, override_limits, explain_plan

# A broadcast limit that fits one Bloom filter page, but not the keys of the duplicates below.
PAGE_SIZE = 512
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + n, random_text(n % 300, 60)) for n in range(500)),
    *[(700, "twice"), (700, "twice"), (None, "twice"), (None, "no id")],
]


def test_deduplication_with_bloom_filter_matches_default_plan(spark):
    docs = documents(spark, ROWS)
    with override_limits(spark, 2000, PAGE_SIZE):
        deduplicated = queries.EXACT_DEDUPLICATOR.drop(docs)
    assert "getbit" in explain_plan(deduplicated)
    assert_rows_equal(deduplicated, queries.EXACT_DEDUPLICATOR.drop(docs).collect())


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.archived_pages])
def test_text_lookups_with_bloom_filter_match_default_plan(spark, tmp_path, query):
    docs = documents(spark, ROWS)
    pages = docs.selectExpr(
        "doc_id AS page_id", "'http://example.org/' AS url", "text AS html"
    )
    docs.write.parquet(table_path(tmp_path, "documents"))
    pages.write.parquet(table_path(tmp_path, "pages"))
    with override_limits(spark, 2000, PAGE_SIZE):
        bloom_filter_rows = query(spark, str(tmp_path)).collect()
    assert len(bloom_filter_rows) >= 200
    assert_rows_equal(query(spark, str(tmp_path)), bloom_filter_rows)
