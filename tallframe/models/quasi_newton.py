"""Distributed L-BFGS for weights that may not fit on a single machine.

The search direction is a linear combination of the gradient and a few past updates, with
coefficients that depend only on their inner products (Chen, Wang and Zhou, "Large-scale L-BFGS
using MapReduce", 2014). Each feature therefore stores its own history, and only the small inner
product matrix is collected to the driver.
"""

from __future__ import annotations

from functools import partial

import numpy as np

from tallframe.linalg.blocks import Kernel, RowBlocks
from tallframe.linalg.keyed import KeyedVectors

_HISTORY_SIZE = 6
# Slot indices in a feature's state. _UNIT holds the scale factor that gives the feature's column
# unit norm, and _POSITION holds the weights divided by that factor.
_UNIT, _POSITION, _GRADIENT = range(3)
_STEP_SLOTS = np.arange(_HISTORY_SIZE) + 3
_GRADIENT_DELTA_SLOTS = _STEP_SLOTS + _HISTORY_SIZE
_NUM_SLOTS = 3 + 2 * _HISTORY_SIZE
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    blocks: RowBlocks, kernel: Kernel, width: int, max_passes: int, tolerance: float
) -> KeyedVectors:
    """Return the ``width`` weights per column that minimize a convex loss, starting from zeros.

    Args:
        kernel: Returns each column's gradient, followed by its part of the block's loss.
        tolerance: Stop when a step's expected decrease in loss is below this value.
    """
    zeros = blocks.column_vectors(
        _NUM_SLOTS * width, lambda ids: np.zeros((len(ids), _NUM_SLOTS * width))
    )
    squared_norms = blocks.sum_columns(
        zeros, lambda b, _: b.sum_columns(b.values**2)[:, None], 1
    )
    state = squared_norms.map(partial(_start, width))
    move = np.zeros(_NUM_SLOTS)
    loss = np.inf
    expected_decrease = np.inf
    for _ in range(max_passes):
        weights = state.map(partial(_compute_weights, width, move))
        trial_state = blocks.sum_columns(weights, kernel, width + 1, after=state)
        *gram, new_loss = trial_state.map(
            partial(_compute_inner_products, width, move)
        ).total()
        if loss - new_loss >= _SUFFICIENT_DECREASE * expected_decrease:
            gram = np.reshape(gram, (_NUM_SLOTS, _NUM_SLOTS))
            state = trial_state.map(partial(_advance_state, width, move))
            loss = new_loss
            move = _compute_search_direction(gram)
            expected_decrease = -move @ gram[_GRADIENT]
        else:
            state = trial_state.map(lambda rows: rows[:, : _NUM_SLOTS * width])
            move = move / 4
            expected_decrease = expected_decrease / 4
        if expected_decrease < tolerance:
            break
    return state.map(partial(_compute_weights, width, np.zeros(_NUM_SLOTS)))


def _unpack_slots(width: int, rows: np.ndarray) -> np.ndarray:
    return rows[:, : _NUM_SLOTS * width].reshape(len(rows), _NUM_SLOTS, width)


def _start(width: int, squared_lengths: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(squared_lengths), _NUM_SLOTS * width))
    rows[:, :width] = np.where(squared_lengths > 0, squared_lengths, 1.0) ** -0.5
    return rows


def _compute_weights(width: int, move: np.ndarray, rows: np.ndarray) -> np.ndarray:
    slots = _unpack_slots(width, rows)
    return slots[:, _UNIT] * (slots[:, _POSITION] + move @ slots)


def _advance_state(width: int, move: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """Return the state after applying a step.

    Args:
        move: The step, expressed as coefficients of the slots.
        tried: The previous state, followed by the gradient and loss at the new position.
    """
    old_state = _unpack_slots(width, tried)
    new_state = old_state.copy()
    step = move @ old_state
    new_state[:, _POSITION] += step
    new_state[:, _GRADIENT] = old_state[:, _UNIT] * tried[:, _NUM_SLOTS * width : -1]
    gradient_delta = new_state[:, _GRADIENT] - old_state[:, _GRADIENT]
    for history, latest in (
        (_STEP_SLOTS, step),
        (_GRADIENT_DELTA_SLOTS, gradient_delta),
    ):
        new_state[:, history] = np.concatenate(
            [latest[:, None], old_state[:, history[:-1]]], axis=1
        )
    return new_state.reshape(len(new_state), _NUM_SLOTS * width)


def _compute_inner_products(
    width: int, move: np.ndarray, tried: np.ndarray
) -> np.ndarray:
    """Return each feature's contribution to the slots' Gram matrix and the loss after a step."""
    slots = _unpack_slots(width, _advance_state(width, move, tried))
    products = slots @ slots.transpose(0, 2, 1)
    return np.hstack([products.reshape(len(slots), _NUM_SLOTS**2), tried[:, -1:]])


def _compute_search_direction(gram: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on slot coefficients instead of full vectors."""
    pairs = [
        (s, y) for s, y in zip(_STEP_SLOTS, _GRADIENT_DELTA_SLOTS) if gram[s, y] > 0
    ]
    direction = -np.eye(_NUM_SLOTS)[_GRADIENT]
    alphas = []
    for s, y in pairs:
        alphas.append(direction @ gram[s] / gram[s, y])
        direction[y] -= alphas[-1]
    for s, y in pairs[:1]:
        direction *= gram[s, y] / gram[y, y]
    for s, y in reversed(pairs):
        direction[s] += alphas.pop() - direction @ gram[y] / gram[s, y]
    return direction
