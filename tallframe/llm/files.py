"""Multi-member gzip files that tasks write and read by byte range."""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple, Self

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tallframe.errors import MalformedInput
from tallframe.storage import hadoop_path

_COMPRESSION_LEVEL = 4
_SCAN_BYTES = 2**14


class Location(NamedTuple):
    """The file name (relative to its folder) and byte range of one gzip member."""

    file: str
    offset: int
    length: int


def folder_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    file_system, location = hadoop_path(spark, path)
    return file_system.makeQualified(location).toUri().toASCIIString()


class MemberWriter:
    """Writes gzip members to a new file.

    Each task attempt uses a unique file name, and Spark commits only the locations from the
    successful attempt, so a lost executor leaves at most an orphaned file.
    """

    def __init__(self, folder: str, suffix: str) -> None:
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        file_system, path = FileSystem.from_uri(folder)
        file_system.create_dir(path)
        self._stream = file_system.open_output_stream(
            f"{path}/{self.name}", None, 2**20
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()

    def append(self, content: bytes) -> Location:
        """Write ``content`` as the next gzip member and return its location."""
        length = self._stream.write(gzip.compress(content, _COMPRESSION_LEVEL, mtime=0))
        self.size += length
        return Location(self.name, self.size - length, length)


def read_members(folder: str, locations: Iterable[Location]) -> Iterator[bytes]:
    """Yield each location's content using one range read; consecutive duplicates share a read."""
    file_system, path = FileSystem.from_uri(folder)
    for file_name, file_locations in groupby(locations, lambda location: location.file):
        with file_system.open_input_file(f"{path}/{file_name}") as source:
            for location, duplicates in groupby(file_locations):
                content = gzip.decompress(
                    source.read_at(location.length, location.offset)
                )
                yield from (content for _ in duplicates)


def scan_members(folder: str, file_name: str) -> Iterator[tuple[Location, bytes]]:
    """Yield the location and content of every member of a file in one sequential scan."""
    file_system, path = FileSystem.from_uri(folder)
    with file_system.open_input_stream(f"{path}/{file_name}", None, 2**20) as source:
        start = position = 0
        unused = b""
        while unused := unused or source.read(_SCAN_BYTES):
            decompressor, parts = zlib.decompressobj(wbits=31), []
            while not decompressor.eof:
                if not (data := unused or source.read(_SCAN_BYTES)):
                    raise MalformedInput(
                        f"{file_name} ends within the member at {start}"
                    )
                parts.append(decompressor.decompress(data))
                unused = decompressor.unused_data
                position += len(data) - len(unused)
            yield Location(file_name, start, position - start), b"".join(parts)
            start = position
