"""Compact windows: all subsequences of a text, grouped by their min-hash.

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree's range,
so it is the min-hash of every subsequence in that range that contains it. A text of *n* tokens
has about n^2/2 subsequences, but only about 2n/t nodes that span at least *t* tokens (Peng,
Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023). Tokens here are word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallframe.linalg.arrays import expand_runs
from tallframe.llm.texts import TextBatch, lengths_to_offsets, iter_word_lists

_SHINGLE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint32(0x9E3779B1)
_UNSCRAMBLE = np.uint32(pow(int(_SCRAMBLE), -1, 2**32))
_HIGH_HALF = np.uint64(0xFFFFFFFF00000000)


class Windows(NamedTuple):
    """Windows where token ``centre`` has the minimum hash in ``[start, stop)`` of text ``text``."""

    text: np.ndarray
    start: np.ndarray
    centre: np.ndarray
    stop: np.ndarray


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of ``shingle_size`` consecutive words, in order."""
    chunks = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
        for words in iter_word_lists(text)
    ]
    return _rolling_hashes(np.concatenate(chunks), shingle_size)


def batch_shingle_hashes(
    texts: TextBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated :func:`shingle_hashes` of a batch of texts, and their offsets.

    Each distinct word is hashed only once.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.to_arrow().view(pa.large_string()))
    )
    encoded = word_lists.flatten().view(pa.large_binary()).dictionary_encode()
    distinct_words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words.to_numpy(False)), np.uint64
    )
    # Leading or trailing whitespace produces an empty word.
    is_word = (pc.binary_length(distinct_words).to_numpy() > 0)[codes]
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    counts = np.maximum(np.diff(offsets) - shingle_size + 1, 0)
    shingles = _rolling_hashes(hashes[codes[is_word]], shingle_size)
    return shingles[expand_runs(offsets[:-1], counts)], lengths_to_offsets(counts)


def iter_shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield the :func:`shingle_hashes` of each text in a column. Null is treated as empty."""
    for chunk in filter(
        len, texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    ):
        for batch in TextBatch.of(chunk).groups():
            shingles, offsets = batch_shingle_hashes(batch, shingle_size)
            yield from (
                shingles[start:stop] for start, stop in pairwise(offsets.tolist())
            )


def _rolling_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    count = max(0, len(word_hashes) - shingle_size + 1)
    hashes = word_hashes[:count]
    for offset in range(1, shingle_size):
        hashes = hashes * _SHINGLE_FACTOR + word_hashes[offset : offset + count]
    return hashes


def find_previous_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's previous occurrence, or -1 if there is none."""
    sorted_hashes = np.sort(hashes)
    previous = np.full(len(hashes), -1)
    if (is_duplicate := sorted_hashes[1:] == sorted_hashes[:-1]).any():
        order = hashes.argsort(kind="stable")
        previous[order[1:][is_duplicate]] = order[:-1][is_duplicate]
    return previous


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Apply a multiply-add hash function whose constants are derived from ``seed``."""
    multiplier, increment = (
        xxh3_64_intdigest(name, seed) for name in (b"factor", b"shift")
    )
    return hashes * np.uint64(multiplier | 1) + np.uint64(increment)


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, min_width: int) -> Windows:
    """Return the nodes of each text's Cartesian tree that span at least ``min_width`` tokens.

    All trees are built together, top-down. Ties are broken by a hash of the position, which keeps
    the tree shallow even for a text that repeats a single word.
    """
    sizes = np.diff(offsets)
    positions = expand_runs(np.zeros_like(sizes), sizes).astype(np.uint32)
    keys = np.append(hashes & _HIGH_HALF | positions * _SCRAMBLE, np.uint64(0))
    text_index = np.arange(len(sizes))
    start = np.zeros_like(sizes)
    stop = sizes
    levels = [np.empty((4, 0), np.int64)]
    while (is_wide := stop - start >= min_width).any():
        text_index = text_index[is_wide]
        start = start[is_wide]
        stop = stop[is_wide]
        ranges = _interleave(start, stop) + offsets[text_index].repeat(2)
        min_keys = np.minimum.reduceat(keys[: ranges[-1] + 1], ranges)[::2]
        centre = (min_keys.astype(np.uint32) * _UNSCRAMBLE).astype(np.int64)
        levels.append([text_index, start, centre, stop])
        text_index = text_index.repeat(2)
        start = _interleave(start, centre + 1)
        stop = _interleave(centre, stop)
    return Windows(*np.hstack(levels))


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
