"""A two-level index from URLs to archive records, for lookups without a full archive scan.

Each capture is a line that starts with its URL in reversed-host form, so a page, a site or a whole
domain can be looked up by prefix. The sorted lines are split into separately compressed blocks,
and a sparse block index stores each block's first line. Each sort task writes one shard with its
own block index, so a lookup never has to load the entire index in one place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName, bind
from tallframe.limits import Limits
from tallframe.llm.files import Location, MemberWriter, folder_uri, read_members
from tallframe.llm.tuples import map_tuples
from tallframe.operators.ordering import MAX_RANGES

LOCATION_SCHEMA = "file string, offset long, length long"

_SHARD_SCHEMA = f"first_line binary, {LOCATION_SCHEMA}"
# Sorts after every valid UTF-8 byte.
_PREFIX_END_SENTINEL = b"\xff"


def url_key(url: ColumnOrName) -> Column:
    """Normalize a URL to a reversed-host key. Null is treated as empty.

    For example, ``https://www.Example.com:443/a?q#top`` becomes ``com,example)/a?q``.
    """
    escaped = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")
    stripped = F.regexp_replace(
        escaped, r"(?is)^([a-z][a-z0-9+.-]*://)?([^/?#]*@)?(www\.)?|#.*", ""
    )

    def reverse_host(address: Column) -> Column:
        authority = F.lower(F.regexp_extract(address, "^[^/?]*", 0))
        labels = F.split(F.regexp_replace(authority, r"\.?(:\d*)?$", ""), r"\.")
        port = F.regexp_extract(authority, r":(?!80$|443$)\d+$", 0)
        path = F.regexp_replace(address, "^[^/?]*/?", "")
        return F.concat(F.array_join(F.reverse(labels), ","), port, F.lit(")/"), path)

    return bind(stripped, reverse_host)


def url_prefix(url: ColumnOrName) -> Column:
    """Return the prefix that matches all captures of a URL."""
    return F.concat(url_key(url), F.lit(" "))


def capture_prefix(url: ColumnOrName, page_id: ColumnOrName) -> Column:
    """Return the prefix that matches a URL's captures with this ``page_id``, which may be null."""
    return F.concat(url_prefix(url), F.format_string("%s ", page_id))


def domain_prefixes(domain: ColumnOrName) -> Column:
    """Return an array of prefixes that together match a domain and all its subdomains and ports."""
    labels = F.substring_index(url_key(domain), ")", 1)
    return F.array(*(F.concat(labels, F.lit(delimiter)) for delimiter in "),:"))


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder that all executors can access."""

    spark: SparkSession
    folder: str

    def write(self, captures: DataFrame, block_lines: int = 1000) -> None:
        """Index rows with ``url``, ``page_id`` and the columns of ``LOCATION_SCHEMA``.

        The whole line is the sort key, so a site or URL with many captures does not cause skew.
        """
        folder = folder_uri(self.spark, self.folder)

        def write_shard(rows: Iterator[tuple[bytes]]) -> Iterator[tuple]:
            lines = (line for (line,) in rows)
            if not (block := list(islice(lines, block_lines))):
                return
            first_line, block_index = block[0], []
            with MemberWriter(folder, ".cdx.gz") as writer:
                while block:
                    member_location = writer.append(b"\n".join(block) + b"\n")
                    block_index.append(
                        b"%b %b" % (block[0], _serialize_location(member_location))
                    )
                    block = list(islice(lines, block_lines))
            with MemberWriter(folder, ".idx.gz") as writer:
                member_location = writer.append(b"\n".join(block_index) + b"\n")
            yield first_line, *member_location

        location = F.concat_ws(" ", F.url_encode("file"), "offset", "length")
        line = F.concat(capture_prefix("url", "page_id"), location)
        lines = captures.select(line.cast("binary").alias("line"))
        num_shards = min(Limits.of(self.spark).tasks_for(captures.count()), MAX_RANGES)
        sorted_lines = lines.repartitionByRange(
            num_shards, "line"
        ).sortWithinPartitions("line")
        map_tuples(sorted_lines, write_shard, _SHARD_SCHEMA).write.parquet(
            f"{self.folder}/shards"
        )

    def find(self, requests: DataFrame) -> DataFrame:
        """Return the locations of all captures whose line starts with a ``prefix`` in ``requests``.

        Prefixes are deduplicated; null and unknown prefixes match nothing. Three binary searches
        narrow each prefix to shards, blocks and lines. Requests are sorted so that each task reads
        few block indexes, then repartitioned by block so that a broad prefix is read in parallel.
        """
        manifest = self.spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{self.folder}/shards"
        )
        shards = sorted(manifest.collect())
        first_lines = [bytes(shard.first_line) for shard in shards]
        index_locations = [tuple(shard[1:]) for shard in shards]
        folder = folder_uri(self.spark, self.folder)

        def find_block_indexes(rows: Iterator[tuple[bytes]]) -> Iterator[tuple]:
            for (prefix,) in rows:
                for index_location in index_locations[
                    _find_candidate_blocks(first_lines, prefix)
                ]:
                    yield prefix, *index_location

        def find_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
            for prefix, entries in _read_member_lines(folder, find_block_indexes(rows)):
                for entry in entries[_find_candidate_blocks(entries, prefix)]:
                    yield prefix, *_parse_location(entry)

        def find_captures(rows: Iterator[tuple]) -> Iterator[Location]:
            for prefix, lines in _read_member_lines(folder, rows):
                yield from map(
                    _parse_location, lines[_find_prefix_lines(lines, prefix)]
                )

        prefixes = requests.select(F.col("prefix").cast("binary")).dropna().distinct()
        num_partitions = Limits.of(self.spark).busy_partitions
        sorted_prefixes = prefixes.repartitionByRange(
            num_partitions, "prefix"
        ).sortWithinPartitions("prefix")
        pointers = map_tuples(
            sorted_prefixes, find_blocks, f"prefix binary, {LOCATION_SCHEMA}"
        )
        # Salt with the range partition id so requests for a hot block stay spread across tasks.
        salted = pointers.withColumn("range", F.spark_partition_id())
        salted = salted.repartition(num_partitions, "file", "offset", "range").drop(
            "range"
        )
        sorted_pointers = salted.sortWithinPartitions("file", "offset")
        return map_tuples(sorted_pointers, find_captures, LOCATION_SCHEMA)


def _read_member_lines(
    folder: str, pointers: Iterable[tuple]
) -> Iterator[tuple[bytes, list[bytes]]]:
    """Yield each prefix with the lines of the gzip member it points to."""
    for location, rows in groupby(pointers, lambda row: row[1:]):
        [content] = read_members(folder, [Location(*location)])
        lines = content.splitlines()
        yield from ((row[0], lines) for row in rows)


def _find_prefix_lines(lines: list[bytes], prefix: bytes) -> slice:
    return slice(
        bisect_left(lines, prefix), bisect_left(lines, prefix + _PREFIX_END_SENTINEL)
    )


def _find_candidate_blocks(first_lines: list[bytes], prefix: bytes) -> slice:
    """Return candidate shards or blocks: those starting with ``prefix``, plus the preceding one."""
    matching = _find_prefix_lines(first_lines, prefix)
    return slice(max(matching.start - 1, 0), matching.stop)


def _serialize_location(location: Location) -> bytes:
    return " ".join(map(str, location)).encode()


def _parse_location(line: bytes) -> Location:
    _, file, offset, length = line.rsplit(b" ", 3)
    return Location(unquote_plus(file.decode()), int(offset), int(length))
