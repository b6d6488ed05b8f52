"""Text batches stored as contiguous byte arrays and processed in segments of bounded size."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tallframe.functions.scalars import ColumnOrName

# Intermediate arrays use tens of bytes of memory per byte of text.
PORTION_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Matches a space or line feed preceded by a byte that cannot end a UTF-8 whitespace character.
_WORD_END = re.compile(rb"(?<=[\x21-\x7e\xb0-\xbf])[ \n]")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * PORTION_BYTES)


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes. Nulls become empty and invalid sequences become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def class_table(classes: dict[int, str]) -> np.ndarray:
    """Build a lookup table from code point to regex character class id, or 0 if none matches.

    Membership uses the Unicode tables of ``tokenizers`` so that token ids match that library's.
    """
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    for class_id, character_class in classes.items():
        members = Replace(Regex(f"[^{character_class}]+"), "").normalize_str(all_chars)
        table[np.frombuffer(members.encode("utf-32-le"), "<u4")] = class_id
    return table


def iter_segment_ranges(text: bytes | memoryview) -> Iterator[tuple[int, int]]:
    """Yield byte ranges of about ``PORTION_BYTES`` that cover a text, split at word boundaries."""
    start = 0
    while word_end := _WORD_END.search(text, start + PORTION_BYTES):
        yield start, word_end.start()
        start = word_end.start()
    yield start, len(text)


def iter_word_lists(text: bytes) -> Iterator[list[bytes]]:
    """Yield each segment's words, split on ASCII whitespace with ASCII letters lowercased."""
    return (
        text[start:stop].lower().split() for start, stop in iter_segment_ranges(text)
    )


class TextBatch(NamedTuple):
    """Byte strings in a contiguous buffer: string *i* is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> TextBatch:
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return TextBatch(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return the strings as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def groups(self) -> Iterator[TextBatch]:
        """Yield consecutive sub-batches of about ``PORTION_BYTES`` without splitting any text."""
        split_indices = np.flatnonzero(np.diff(self.offsets[:-1] // PORTION_BYTES)) + 1
        for start, stop in pairwise([0, *split_indices, len(self.offsets) - 1]):
            offsets = self.offsets[start : stop + 1]
            yield TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def portions(self) -> Iterator[TextBatch]:
        """Yield segments split at word boundaries. Texts outside a segment appear as empty."""
        for start, stop in iter_segment_ranges(self.data.data):
            yield TextBatch(
                self.data[start:stop], self.offsets.clip(start, stop) - start
            )

    def borders(self) -> np.ndarray:
        """Return a mask over offsets 0 to ``len(data)`` marking where a text starts or ends."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def starts_character(self) -> np.ndarray:
        """Return a mask marking the first byte of each UTF-8 character."""
        return (self.data & 0xC0) != 0x80

    def classes(self, table: np.ndarray) -> np.ndarray:
        """Look up the class id of each byte's character in a :func:`class_table`."""
        class_ids = np.frombuffer(
            bytearray(self.data).translate(table[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        codes = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        class_ids[non_ascii] = np.repeat(
            table[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return class_ids

    def distinct(self) -> tuple[TextBatch, np.ndarray]:
        """Dictionary-encode the batch into its distinct strings and each string's index."""
        encoded = self.to_arrow().dictionary_encode()
        return TextBatch.of(encoded.dictionary), encoded.indices.to_numpy()


def map_texts(
    data: Column, func: Callable[[TextBatch], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a binary column in sub-batches. It must return one value per string."""
    limit_batch_bytes(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply_in_batches(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in TextBatch.of(column).groups()]
        )

    return apply_in_batches(data)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
