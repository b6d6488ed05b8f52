"""Viterbi decoding of label sequences with a constant penalty for each label change."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_STEPS_PER_CHUNK = 128


class LabelSpans(NamedTuple):
    """Ordered spans, each covering items ``start <= i < stop`` of one sequence with one label."""

    sequence: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    label: np.ndarray


def decode_spans(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> LabelSpans:
    """Return the label spans that maximize each sequence's total score minus penalties.

    Decoding is exact, and ties go to the lower label.

    Args:
        scores: Integer scores of shape (items, labels).
        offsets: The item offsets of the sequence boundaries.
    """
    seq_ids = np.flatnonzero(np.diff(offsets))
    if len(seq_ids) == 0:
        return LabelSpans(*[seq_ids] * 4)
    has_previous = np.ones(len(scores), bool)
    has_previous[offsets[seq_ids]] = False
    path_scores = _compute_relative_path_scores(scores, has_previous, penalty)

    # Backtrack: a span starts after the last item where its label trailed by the full penalty.
    switch_points = (path_scores == -penalty) * np.arange(
        1, len(scores) + 1, dtype=np.int32
    )
    span_starts = np.maximum.accumulate(switch_points, axis=1)
    stop, span_batches = offsets[seq_ids + 1], []
    while len(seq_ids):
        label = path_scores[:, stop - 1].argmax(axis=0)
        start = np.maximum(span_starts[label, stop - 1], offsets[seq_ids])
        span_batches.append([seq_ids, start, stop, label])
        unfinished = start > offsets[seq_ids]
        seq_ids = seq_ids[unfinished]
        stop = start[unfinished]
    spans = np.hstack(span_batches)
    return LabelSpans(*spans[:, spans[1].argsort()])


def _compute_relative_path_scores(
    scores: np.ndarray, has_previous: np.ndarray, penalty: int
) -> np.ndarray:
    """Compute path scores per label and item, relative to the best and clipped at ``-penalty``.

    Items are split into chunks that are processed in lockstep, which avoids a long loop over a
    long sequence. Each chunk starts from an all-zero state and is recomputed whenever the previous
    chunk's final state differs from its initial state. The initial state's influence fades
    quickly, so this converges in a few passes.
    """
    num_items, num_labels = scores.shape
    padding = -num_items % _STEPS_PER_CHUNK
    scores = np.pad(scores, [(0, padding), (0, 0)]).reshape(
        -1, _STEPS_PER_CHUNK, num_labels
    )
    scores = np.ascontiguousarray(scores.transpose(1, 2, 0))
    has_previous = np.pad(has_previous, (0, padding)).reshape(-1, _STEPS_PER_CHUNK).T

    path_scores = np.empty_like(scores)
    initial_states = np.zeros_like(scores[0])
    stale_chunks = np.arange(initial_states.shape[1])
    while len(stale_chunks):
        state = initial_states[:, stale_chunks]
        chunk_scores = scores.take(stale_chunks, axis=2)
        for step_scores, carry_mask in zip(chunk_scores, has_previous[:, stale_chunks]):
            step_scores += state * carry_mask
            state = np.maximum(
                step_scores - step_scores.max(axis=0), -penalty, out=step_scores
            )
        path_scores[:, :, stale_chunks] = chunk_scores
        final_states = path_scores[-1, :, :-1]
        stale_chunks = (
            np.flatnonzero((final_states != initial_states[:, 1:]).any(axis=0)) + 1
        )
        initial_states[:, 1:] = final_states
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_items]
