"""Count WordPiece tokens in linear time without materializing them.

Greedy longest-match tokenization restarts in the vocabulary trie after every token, which is
quadratic in word length. Here each trie node precomputes what happens on a mismatch: the number
of tokens completed, and a failure link to the node for the remaining suffix (Song et al., "Fast
WordPiece Tokenization", 2021). As a result, every byte is read once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tallframe.functions.scalars import ColumnOrName
from tallframe.llm.texts import (
    TextBatch,
    class_table,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
    encode_utf8,
)

COUNTS_TYPE = "n_words long, n_tokens long, n_unknown long"

# Root nodes of the two tries: one for word-initial tokens and one for continuation tokens.
_FIRST, _FURTHER = 0, 1
_SPACE, _PUNCTUATION = 1, 2
_CLASSES = {_SPACE: r"\s", _PUNCTUATION: r"\p{P}$+<=>^`|~"}


@dataclass(frozen=True)
class WordPieceCounter:
    """A byte-level longest-match automaton for a WordPiece vocabulary.

    Attributes:
        children: Per node, a mapping from byte to child node.
        failures: Per node, the failure link to follow on a mismatch, or None if no token matches.
        popped: Per node, the number of tokens completed by following its failure link.
    """

    children: list[dict[int, int]]
    failures: list[int | None]
    popped: list[int]
    classes: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: Iterable[str], subword_prefix: str = "##"
    ) -> WordPieceCounter:
        """Build the automaton. Continuation tokens start with ``subword_prefix``."""
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for token in vocabulary:
            node = _FURTHER if token.startswith(subword_prefix) else _FIRST
            for byte in token.removeprefix(subword_prefix).encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)
        return cls(
            children,
            *_build_failure_links(children, terminal_nodes),
            class_table(_CLASSES),
        )

    def count(self, text: ColumnOrName) -> Column:
        """Return a ``COUNTS_TYPE`` struct for text of any length, with zeros if null or empty.

        Words are split on whitespace, and each punctuation mark is a separate word. A word that
        greedy matching cannot tokenize counts as one unknown token.
        """
        return map_texts(encode_utf8(text), self.count_texts, COUNTS_TYPE)

    def count_texts(self, texts: TextBatch) -> pa.Array:
        """Compute the result of :meth:`count` for one batch on an executor."""
        n_words, n_known, n_unknown = sum(map(self._count_portion, texts.portions()))
        return to_struct_array(
            n_words=n_words, n_tokens=n_known + n_unknown, n_unknown=n_unknown
        )

    def pieces_in(self, word: bytes) -> int:
        """Return the number of WordPiece tokens in a word, or 0 if it is unknown."""
        children = self.children
        failure_links = self.failures
        pop_counts = self.popped
        node, n_tokens = _FIRST, 0
        for byte in word:
            while (child := children[node].get(byte)) is None:
                n_tokens += pop_counts[node]
                if (node := failure_links[node]) is None:
                    return 0
            node = child
        while node != _FURTHER:
            n_tokens += pop_counts[node]
            if (node := failure_links[node]) is None:
                return 0
        return n_tokens

    def _count_portion(self, texts: TextBatch) -> np.ndarray:
        class_ids = texts.classes(self.classes)
        is_boundary = texts.borders()
        is_boundary[1:-1] |= class_ids[:-1] != class_ids[1:]
        is_boundary[:-1] |= (class_ids == _PUNCTUATION) & texts.starts_character()
        boundaries = np.flatnonzero(is_boundary)
        is_word = class_ids[boundaries[:-1]] != _SPACE
        words = TextBatch.of(
            TextBatch(texts.data, boundaries).to_arrow().filter(is_word)
        )
        distinct_words, indices = words.distinct()

        word_bytes = distinct_words.to_arrow().to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self.pieces_in, word_bytes), np.int64)[indices]
        offsets = boundaries[:-1][is_word].searchsorted(texts.offsets)
        return np.diff(
            [
                offsets,
                lengths_to_offsets(counts)[offsets],
                lengths_to_offsets(counts == 0)[offsets],
            ]
        )


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[list[int | None], list[int]]:
    """Compute failure links and pop counts breadth-first, as each depends on shallower nodes."""
    failure_links: list[int | None] = [None] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_FIRST, _FURTHER])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _FURTHER, 1
                continue
            fallback = failure_links[parent]
            n_tokens = pop_counts[parent]
            while fallback is not None and byte not in children[fallback]:
                fallback, n_tokens = (
                    failure_links[fallback],
                    n_tokens + pop_counts[fallback],
                )
            if fallback is not None:
                failure_links[node], pop_counts[node] = (
                    children[fallback][byte],
                    n_tokens,
                )
    return failure_links, pop_counts


def load_sentencepiece_vocabulary(path: str | Path) -> list[str]:
    """Load a SentencePiece model's vocabulary and convert it to WordPiece format.

    Single characters are added as both word-initial and continuation tokens.
    """
    model = SentencePieceProcessor(model_file=str(path))
    vocabulary = set()
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        if len(piece) == 1:
            vocabulary |= {piece, f"##{piece}"}
        else:
            vocabulary.add(piece[1:] if piece.startswith("▁") else f"##{piece}")
    return sorted(vocabulary)
