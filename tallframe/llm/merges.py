"""Apply ranked byte-pair encoding (BPE) merges to batches of text fragments."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallframe.linalg.arrays import expand_runs, starts_of
from tallframe.llm.texts import TextBatch

# Merging is vectorized across fragments of up to 2**_POSITION_BITS bytes; longer ones run singly.
_POSITION_BITS = 6
_NO_MERGE = 2**25 - 1
# A vectorized pass over this many tokens takes about as long as one heap-based merge.
_TOKENS_PER_HEAP_MERGE = 256


class EncodedFragments(NamedTuple):
    """Flattened token ids. Fragment *i* has ``counts[i]`` ids, starting at ``ids[starts[i]]``."""

    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def concatenate(self, indices: np.ndarray) -> np.ndarray:
        """Concatenate the token ids of the fragments at ``indices``."""
        return self.ids[expand_runs(self.starts[indices], self.counts[indices])]


class Merges(NamedTuple):
    """BPE merge rules.

    Starting from a fragment's bytes, the lowest-ranked pair is merged, leftmost first, until no
    rule applies.

    Attributes:
        byte_ids: The token id of each byte.
        pairs: The mergeable token pairs in rank order, packed as ``left << 32 | right``.
        products: The merged token id of each pair, in rank order.
    """

    byte_ids: np.ndarray
    pairs: pd.Index
    products: np.ndarray

    def encode(self, fragments: TextBatch) -> EncodedFragments:
        """Encode each fragment independently."""
        lengths = np.diff(fragments.offsets)
        results = [(np.empty(0, np.intp), np.empty((0, 0), np.uint32))]
        results += self._merge_short(fragments)
        for index in np.flatnonzero(lengths > 2**_POSITION_BITS):
            start, stop = fragments.offsets[index : index + 2]
            results.append(
                ([index], self._merge_long(fragments.data[start:stop])[None])
            )

        indices = np.concatenate([indices for indices, _ in results])
        sizes = np.concatenate([np.full(*ids.shape) for _, ids in results])
        starts, counts = np.zeros((2, len(lengths)), np.int64)
        starts[indices], counts[indices] = starts_of(sizes), sizes
        return EncodedFragments(
            np.concatenate([ids.ravel() for _, ids in results]), starts, counts
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        # The bitmask turns the -1 returned for a missing pair into _NO_MERGE.
        return ranks.astype(np.int32).reshape(left.shape) & _NO_MERGE

    def _merge_short(
        self, fragments: TextBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode the short fragments, yielding their indices and one row of token ids for each.

        All fragments with ``width`` tokens form the columns of a matrix. Those with a mergeable
        pair are merged once, then batched with the fragments that started one token shorter.
        """
        lengths = np.diff(fragments.offsets)
        max_width = int(lengths.max(initial=0, where=lengths <= 2**_POSITION_BITS))
        indices = np.empty(0, np.intp)
        tokens, ranks = (
            np.empty((max_width, 0), np.uint32),
            np.empty((max_width, 0), np.int32)[1:],
        )
        for width in range(max_width, 0, -1):
            positions = np.arange(width, dtype=np.int32)[:, None]
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = self.byte_ids[
                fragments.data[fragments.offsets[new_indices] + positions]
            ]
            indices, tokens = np.hstack([indices, new_indices]), np.hstack(
                [tokens, new_tokens]
            )
            ranks = np.hstack([ranks, self._ranks(new_tokens[:-1], new_tokens[1:])])

            best_merges = (ranks << _POSITION_BITS | positions[:-1]).min(
                axis=0, initial=2**31 - 1
            )
            can_merge = best_merges >> _POSITION_BITS < _NO_MERGE
            yield indices[~can_merge], tokens.compress(~can_merge, axis=1).T
            if width > 1:
                indices = indices[can_merge]
                tokens, ranks = (
                    matrix.compress(can_merge, axis=1) for matrix in (tokens, ranks)
                )
                tokens, ranks = self._merge_once(tokens, ranks, best_merges[can_merge])

    def _merge_once(
        self, tokens: np.ndarray, ranks: np.ndarray, best_merges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pos = best_merges & (2**_POSITION_BITS - 1)
        is_before_merge = np.arange(len(ranks), dtype=np.int32)[:, None] < pos
        tokens = tokens[1:] + is_before_merge * (tokens[:-1] - tokens[1:])
        ranks = ranks[1:] + is_before_merge[:-1] * (ranks[:-1] - ranks[1:])

        num_fragments = len(best_merges)
        merged = pos.astype(np.intp) * num_fragments + np.arange(num_fragments)
        tokens.put(merged, self.products[best_merges >> _POSITION_BITS])
        changed = np.concatenate(
            [merged[pos > 0] - num_fragments, merged[pos < len(ranks)]]
        )
        ranks.put(
            changed,
            self._ranks(tokens.take(changed), tokens.take(changed + num_fragments)),
        )
        return tokens, ranks

    def _merge_common(self, tokens: np.ndarray) -> np.ndarray:
        """Merge the lowest-ranked pair in bulk while it is frequent, as in repetitive text."""
        ranks = self._ranks(tokens[:-1], tokens[1:])
        while (rank := ranks.min(initial=_NO_MERGE)) < _NO_MERGE:
            positions = np.flatnonzero(ranks == rank)
            if len(positions) * _TOKENS_PER_HEAP_MERGE < len(tokens):
                break
            # Pairs overlap in a run of identical tokens, so only every second one is merged.
            run_starts = np.maximum.accumulate(
                positions * (np.diff(positions, prepend=-2) > 1)
            )
            positions = positions[(positions - run_starts) % 2 == 0]
            merged = np.delete(tokens, positions + 1)
            merged[positions - np.arange(len(positions))] = self.products[rank]
            ranks = self._ranks(merged[:-1], merged[1:])
            # Discard this pass if it created a lower-ranked pair, which should have taken priority.
            if ranks.min(initial=_NO_MERGE) < rank:
                break
            tokens = merged
        return tokens

    def _merge_long(self, fragment: np.ndarray) -> np.ndarray:
        """Encode one long fragment in O(n log n), using a heap over a linked list of tokens."""
        initial = self._merge_common(self.byte_ids[fragment])
        ranks = [*self._ranks(initial[:-1], initial[1:]).tolist(), _NO_MERGE]
        tokens, end = initial.tolist(), len(initial)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank < _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed] = int(self.products[rank]), None
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            ranks[pos] = ranks[removed] = ranks[prev_pos[pos]] = _NO_MERGE
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair = (
                    tokens[left] << 32 | tokens[right]
                    if 0 <= left and right < end
                    else -1
                )
                if pair in self.pairs:
                    ranks[left] = self.pairs.get_loc(pair)
                    heapq.heappush(heap, (ranks[left], left))
        return np.array([token for token in tokens if token is not None], np.uint32)
