"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A merge can only join two bytes that are adjacent in some vocabulary token, so a text can be split
between any other pair without changing its token ids. Combined with the tokenizer's own word
boundaries, these splits produce short, frequently repeated fragments, even in scripts without
spaces. Each distinct fragment is encoded once, independently, and the results are concatenated.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName, as_column
from tallframe.llm.merges import Merges
from tallframe.llm.texts import (
    TextBatch,
    class_table,
    map_texts,
    lengths_to_offsets,
    encode_utf8,
)

# Token id sequences are stored as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
# English contraction suffixes that byte-level tokenizers treat as separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec that matches the ``tokenizers`` library, without inserting any extra tokens.

    Attributes:
        spellings: The bytes of each token, indexed by token id.
        joinable: Whether two bytes are adjacent in some token, indexed by ``first << 8 | second``.
        special_ids: The ids of the special tokens, which are matched whole and take precedence.
    """

    merges: Merges
    spellings: TextBatch
    joinable: np.ndarray
    special_ids: dict[bytes, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> BytePairCodec:
        """Load a ``tokenizer.json``. Only the driver needs the file, not the executors."""
        config = json.loads(Path(path).read_bytes())
        _require_byte_level(config)
        vocab = config["model"]["vocab"]
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        to_latin = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        byte_vocab = {
            token.translate(to_latin).encode("latin-1"): i for token, i in vocab.items()
        }
        rules = [
            r.split(" ") if isinstance(r, str) else r for r in config["model"]["merges"]
        ]
        merges = Merges(
            np.array([byte_vocab[bytes([byte])] for byte in range(256)], np.uint32),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in rules], np.int64
            ),
            np.array([vocab[left + right] for left, right in rules], np.uint32),
        )

        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (byte_vocab | special_ids).items()
        }
        tokens = TextBatch.of(
            pa.array([id_to_token.get(i) for i in range(max(id_to_token) + 1)])
        )
        joinable = np.zeros(2**16, bool)
        joinable[_byte_pairs(tokens.data)[~tokens.borders()[1:-1]]] = True
        return cls(merges, tokens, joinable, special_ids, class_table(_CLASSES))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text of any length as a binary of ``ID_TYPE`` ids. Null is treated as empty."""
        return map_texts(encode_utf8(text), self.encode_texts, "binary")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode a binary of ``ID_TYPE`` ids to text.

        Null is treated as empty, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        return map_texts(as_column(ids), self.decode_texts, "string")

    def encode_texts(self, texts: TextBatch) -> pa.Array:
        """Encode a batch of texts. This is the executor side of :meth:`encode`."""
        ids, offsets = zip(*map(self._encode_portion, texts.portions()))
        data = np.concatenate(ids).astype(ID_TYPE, copy=False).view(np.uint8)
        return (
            TextBatch(data, sum(offsets) * ID_TYPE.itemsize)
            .to_arrow()
            .cast(pa.binary())
        )

    def decode_texts(self, sequences: TextBatch) -> pa.Array:
        """Decode a batch of id sequences. This is the executor side of :meth:`decode`."""
        ids = sequences.data.view(ID_TYPE)
        vocab = self.spellings.to_arrow()
        tokens = TextBatch.of(vocab.take(pa.array(ids, mask=ids >= len(vocab))))
        texts = TextBatch(
            tokens.data, tokens.offsets[sequences.offsets // ID_TYPE.itemsize]
        )
        decoded = [
            text.decode(errors="replace") for text in texts.to_arrow().to_pylist()
        ]
        return pa.array(decoded, pa.string())

    def _encode_portion(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        boundaries = texts.borders()
        special_matches = self._find_specials(texts)
        for match in special_matches:
            boundaries[match.start()] = boundaries[match.end()] = True
        split_mask = _find_word_boundaries(
            texts, texts.classes(self.classes), boundaries
        )
        split_mask[1:-1] |= ~self.joinable.take(_byte_pairs(texts.data))
        for match in special_matches:
            split_mask[match.start() + 1 : match.end()] = False

        fragments = TextBatch(texts.data, np.flatnonzero(split_mask))
        distinct_fragments, indices = fragments.distinct()
        encoded = self.merges.encode(distinct_fragments)
        for match in special_matches:
            index = indices[fragments.offsets.searchsorted(match.start())]
            encoded.counts[index] = 1
            encoded.ids[encoded.starts[index]] = self.special_ids[match[0]]
        offsets = lengths_to_offsets(encoded.counts[indices])[
            fragments.offsets.searchsorted(texts.offsets)
        ]
        return encoded.concatenate(indices), offsets

    def _find_specials(self, texts: TextBatch) -> list[re.Match[bytes]]:
        data = texts.data.tobytes()
        offsets = texts.offsets.tolist()
        present = sorted(
            (token for token in self.special_ids if token in data), key=len
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, reversed(present))))
        return [
            m
            for span in zip(offsets, offsets[1:])
            for m in pattern.finditer(data, *span)
        ]


def token_count(ids: ColumnOrName) -> Column:
    """Count the tokens in a binary of ``ID_TYPE`` ids."""
    return (F.length(ids) / ID_TYPE.itemsize).cast("long")


def unpack_token_ids(ids: ColumnOrName) -> Column:
    """Convert a binary of ``ID_TYPE`` ids to an array of longs. Null is treated as empty."""

    def unpack(sequences: TextBatch) -> pa.Array:
        offsets = (sequences.offsets // ID_TYPE.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, sequences.data.view(ID_TYPE).astype(np.int64)
        )

    return map_texts(as_column(ids), unpack, "array<long>")


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _find_word_boundaries(
    texts: TextBatch, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word boundaries. A word is a contraction or a run of one character class."""
    split_mask = boundaries.copy()
    split_mask[1:-1] |= char_classes[:-1] != char_classes[1:]

    # Split off the last whitespace character before a word. A plain space attaches to that word.
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~boundaries[1:-1]
    split_mask[1:-1] &= ~(is_last_space & (texts.data[:-1] == ord(" ")))
    starts_character = texts.starts_character()[:-1]
    while is_last_space.any():
        split_mask[:-2] |= is_last_space & starts_character
        is_last_space = np.roll(is_last_space & ~starts_character, -1)

    for contraction in _CONTRACTION.finditer(texts.data.data):
        start, stop = contraction.span()
        if split_mask[start] and not (boundaries[start + 1] or boundaries[stop - 1]):
            split_mask[start + 1], split_mask[stop] = False, True
    return split_mask


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, model_options))
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without a normalizer or a prefix space is supported"
        )
    for token in config["added_tokens"]:
        is_context_sensitive = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        if is_context_sensitive or re.search(r"\s", token["content"]):
            raise ValueError(
                f"the added token {token['content']!r} depends on white space"
            )
