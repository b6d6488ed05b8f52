"""Tests for WARC archives: lossless round trips, file format, and index lookups."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tallframe.errors import MalformedInput
from tallframe.llm.capture_index import (
    capture_prefix,
    domain_prefixes,
    url_key,
    url_prefix,
)
from tallframe.llm.queries import archived_pages
from tallframe.llm.warc import WebArchive
from tallframe.llm.warc_records import Page, build_page_record, parse_record
from tests.llm.corpus import random_text, read_table_rows
from tests.support import assert_rows_equal, make_dataframe, override_limits

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages; two values deliberately mimic WARC record headers.
ROWS = [
    (1, "https://example.org/", None),
    (2, None, ""),
    (
        3,
        "https://example.org/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\né😀\r\n\r\n",
    ),
    (4, "https://example.org/huge", "<p>huge</p>" * 400_000),
    *[(5, "https://example.org/twice", "twice")] * 2,
    (None, "https://example.org/unnamed", "twice"),
    (None, "https://example.org/unnamed", "only here"),
    *((n, "https://example.com/hot", f"version {n % 7}") for n in range(100, 160)),
    *(
        (n, f"http://s{n % 3}.example.com:8080/{n}", f"page {n}")
        for n in range(200, 230)
    ),
    (300, "https://example.community/", "another domain"),
    (301, "https://example.com/hotter", "another page"),
]


def expected_record_metadata(rows, min_bytes=0):
    first_id_by_html = {}
    for page_id, _, html in sorted(row for row in rows if row[0] is not None):
        first_id_by_html.setdefault(html or "", page_id)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = (
            first_id_by_html.get(html or "") if len(payload) >= min_bytes else None
        )
        type_and_ref = (
            ("response", None)
            if original_id in (None, page_id)
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


def select_record_metadata(records_df):
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web") / "an archive"
    pages_df = make_dataframe(spark, ROWS, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS file", "3 AS first"
    )
    with override_limits(spark, task_rows=16, broadcast_values=2):
        WebArchive(spark, str(path)).write(pages_df, file_bytes=4000, block_lines=4)
    return path


def test_round_trip_preserves_all_records(spark, folder):
    records_df = WebArchive(spark, str(folder)).read()
    assert_rows_equal(
        select_record_metadata(records_df), expected_record_metadata(ROWS)
    )
    responses = [
        row
        for row, metadata in zip(ROWS, expected_record_metadata(ROWS))
        if metadata[3] == "response"
    ]
    payloads_df = records_df.filter("payload IS NOT NULL").select("page_id", "payload")
    assert_rows_equal(
        payloads_df,
        [(page_id, (html or "").encode()) for page_id, _, html in responses],
    )


def test_files_are_standard_warc_and_revisits_reference_responses(folder):
    headers = []
    for file in folder.glob("warc/*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) + 4 :]
    assert sum(header["WARC-Type"] != "warcinfo" for header in headers) == len(ROWS)
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids


def test_cdx_index_is_sorted_and_secondary_index_is_sparse(folder):
    shards, secondary_indexes = (
        sorted(
            gzip.decompress(file.read_bytes()).splitlines()
            for file in folder.glob(pattern)
        )
        for pattern in ("index/*.cdx.gz", "index/*.idx.gz")
    )
    lines = [line for shard in shards for line in shard]
    assert len(shards) > 3 and len(lines) == len(ROWS) and lines == sorted(lines)
    assert [
        [entry.rsplit(b" ", 3)[0] for entry in index] for index in secondary_indexes
    ] == [shard[::4] for shard in shards]


@pytest.mark.parametrize(
    ("make_prefix", "expected"),
    [
        (lambda: url_prefix(F.lit("http://WWW.example.com/hot#top")), range(100, 160)),
        (lambda: capture_prefix(F.lit("https://example.com/hot"), F.lit(123)), [123]),
        (
            lambda: F.explode(domain_prefixes(F.lit("example.com"))),
            [*range(100, 160), *range(200, 230), 301],
        ),
        (lambda: F.explode(F.lit([None, "!", "org,example)/i", "zz"])), []),
    ],
    ids=["url", "capture", "domain", "absent"],
)
def test_prefix_lookup_returns_exactly_the_matching_captures(
    spark, folder, make_prefix, expected
):
    requests_df = spark.range(2).select(make_prefix().alias("prefix"))
    result_df = WebArchive(spark, str(folder)).fetch(requests_df).select("page_id")
    assert_rows_equal(result_df, [(page_id,) for page_id in expected])


def test_url_keys_reverse_the_host(spark):
    cases = [
        ("https://www.Example.com:443/A?q=1#top", "com,example)/A?q=1"),
        ("http://user@a.b.example.org.:81", "org,example,b,a:81)/"),
        ("example.net?mail=a@b c", "net,example)/?mail=a@b%20c"),
        (None, ")/"),
    ]
    assert_rows_equal(
        make_dataframe(spark, cases, "url string, key string").select(
            "url", url_key("url")
        ),
        cases,
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    rows = ROWS[4:30]
    archive.write(make_dataframe(spark, rows, PAGE_SCHEMA), min_revisit_bytes=9)
    assert_rows_equal(
        select_record_metadata(archive.read()),
        expected_record_metadata(rows, min_bytes=9),
    )
    with pytest.raises(FileExistsError):
        archive.write(make_dataframe(spark, rows, PAGE_SCHEMA))


def test_indexes_warc_files_from_external_crawler(spark, tmp_path):
    def build_record(record_type, url, block):
        header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: <{url}>\r\n"
        return gzip.compress(
            f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
        )

    (tmp_path / "warc").mkdir()
    bodies = {f"http://example.org/{n}": random_text(n, 10**n) for n in range(5)}
    with open(tmp_path / "warc" / "a crawl+1.warc.gz", "wb") as file:
        for url, body in bodies.items():
            file.write(build_record("request", url, "GET / HTTP/1.1\r\n\r\n"))
            file.write(build_record("response", url, f"HTTP/1.1 200 OK\r\n\r\n{body}"))
    archive = WebArchive(spark, str(tmp_path))
    archive.index_files()
    assert_rows_equal(
        archive.read().selectExpr("url", "string(payload)"), bodies.items()
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(make_dataframe(spark, [], PAGE_SCHEMA))
    assert archive.read().collect() == []


def test_parse_record_rejects_corrupted_records():
    record = build_page_record(
        Page(1, "https://example.org/"), b"content", None, "2025-01-01T00:00:00Z"
    )
    # Both records are corrupted on purpose.
    for corrupted in (record.replace(b"content", b"CONTENT"), record[:-9]):
        with pytest.raises(MalformedInput):
            parse_record(corrupted)


def test_query_returns_metadata_for_every_page(spark, data_dir):
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "pages")]
    assert_rows_equal(archived_pages(spark, data_dir), expected_record_metadata(rows))
