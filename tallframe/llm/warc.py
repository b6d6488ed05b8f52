"""A web archive: WARC files with one gzip member per record, and an index of their captures.

Tasks write and range-read the files directly, so the folder must be on a file system accessible
to both Spark and PyArrow, such as HDFS, an object store or a shared mount.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.limits import Limits
from tallframe.llm.capture_index import LOCATION_SCHEMA, CaptureIndex
from tallframe.llm.files import (
    Location,
    MemberWriter,
    folder_uri,
    read_members,
    scan_members,
)
from tallframe.llm.texts import encode_utf8
from tallframe.llm.tuples import map_tuples
from tallframe.llm.warc_records import (
    RECORD_SCHEMA,
    Page,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from tallframe.operators.sieve import bloom_filter_join
from tallframe.storage import require_empty_path, store

_CAPTURE_SCHEMA = f"page_id long, url string, {LOCATION_SCHEMA}"
# Files are split into byte ranges of this size; records in one range are read by the same task.
_READ_RANGE_BYTES = 2**20


@dataclass(frozen=True)
class WebArchive:
    """A web archive in ``folder``, with WARC files in ``warc/`` and the index in ``index/``."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> CaptureIndex:
        """The index that maps each capture to its file location."""
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 2**30,
        block_lines: int = 1000,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to an empty folder.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        smallest id is written as a response and the others as revisits of it. Null HTML is treated
        as empty. A null or empty URL is written as ``about:blank`` and read back as null. A row
        with a null id can be a revisit, but never a revisit target. Duplicate rows produce
        duplicate records, and empty input produces an empty archive.
        """
        require_empty_path(self.spark, self.folder)
        warc_uri = folder_uri(self.spark, f"{self.folder}/warc")
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for first_row in rows:
                with MemberWriter(warc_uri, ".warc.gz") as writer:
                    writer.append(build_warcinfo_record(writer.name, date))
                    for page_id, url, payload, revisit_target in chain(
                        [first_row], rows
                    ):
                        original = Page(**revisit_target) if revisit_target else None
                        record = build_page_record(
                            Page(page_id, url), payload, original, date
                        )
                        yield page_id, url, *writer.append(record)
                        if writer.size >= file_bytes:
                            break

        df = _with_revisit_targets(pages, min_revisit_bytes)
        self.index.write(
            store(map_tuples(df, write_partition, _CAPTURE_SCHEMA)), block_lines
        )

    def index_files(self, block_lines: int = 1000) -> None:
        """Index the ``*.warc.gz`` files that a crawler wrote to ``warc/``, reading each once.

        Responses and revisits are indexed by URL. ``page_id`` is null for records without one.
        """
        warc_uri = folder_uri(self.spark, f"{self.folder}/warc")

        def scan_captures(files: Iterator[tuple]) -> Iterator[tuple]:
            for (file,) in files:
                for location, content in scan_members(warc_uri, file):
                    if record := parse_record(content):
                        yield *record[:2], *location

        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.warc.gz"
        )
        files = reader.load(f"{self.folder}/warc").select(
            F.substring_index("path", "/", -1)
        )
        self.index.write(
            store(map_tuples(files, scan_captures, _CAPTURE_SCHEMA)), block_lines
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Look up each ``prefix`` in the index and return its records as ``RECORD_SCHEMA`` rows.

        A revisit has the size and digest of the full payload, but its ``payload`` is null.
        """
        warc_uri = folder_uri(self.spark, f"{self.folder}/warc")

        def read(rows: Iterator[tuple]) -> Iterator[tuple]:
            return map(parse_record, read_members(warc_uri, map(Location._make, rows)))

        num_partitions = Limits.of(self.spark).busy_partitions
        read_range = F.floor(F.col("offset") / _READ_RANGE_BYTES)
        locations = self.index.find(requests).repartition(
            num_partitions, "file", read_range
        )
        return map_tuples(
            locations.sortWithinPartitions("file", "offset"), read, RECORD_SCHEMA
        )

    def read(self) -> DataFrame:
        """Read all response and revisit records."""
        return self.fetch(self.spark.range(1).select(F.lit("").alias("prefix")))


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and each row's revisit target, if any.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks. Only digests
    are aggregated, and pages ruled out by a Bloom filter of duplicate digests are not shuffled.
    """
    hashed = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    page = F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))
    by_digest = hashed.filter(F.length("payload") >= min_bytes).groupBy("content")
    digest_counts = by_digest.agg(F.min(page).alias("first"), F.count("*").alias("n"))
    duplicates = store(digest_counts.filter("n > 1"))
    num_values = F.ceil(F.sum(8 + F.length(encode_utf8("first.url")) / 8))
    size_stats = duplicates.agg(F.count("*"), F.coalesce(num_values, F.lit(0))).first()

    joined = bloom_filter_join(
        hashed, duplicates, ["content"], "left", *size_stats, hot_keys=True
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first")
    )
    return joined.select("page_id", "url", "payload", original.alias("original"))
