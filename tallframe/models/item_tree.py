"""Exact maximum inner product search using branch and bound.

Items are bucketed by descending norm so that high scores are found early. Each bucket is split
recursively along the axis where user scores vary most. A node's centre and extent give an upper
bound on the scores of its items (Ram and Gray, "Maximum Inner-Product Search using Cone Trees",
2012), so nodes that cannot reach a user's current k-th best score are pruned. The fraction of
nodes visited shrinks as the number of items grows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallframe.linalg.arrays import expand_runs

LEAF_ITEMS = 16
# Keeps floating-point error from pruning an item that ties with the k-th best score.
_SLACK = 1e-9


class _ItemGroup(NamedTuple):
    """A tree node with a bounding ball (``radius``) and box (``half_sides``) around ``centre``."""

    centre: np.ndarray
    half_sides: np.ndarray
    radius: float
    top_norm: float
    items: np.ndarray
    halves: list[_ItemGroup]


class ItemTree:
    """An item search index tuned to the given users. ``scored`` counts the pairs evaluated."""

    def __init__(self, items: np.ndarray, users: np.ndarray) -> None:
        eigenvalues, self._axes = np.linalg.eigh(users.T @ users)
        self._items, self._turned = items, items @ self._axes
        splits = LEAF_ITEMS * 4 ** np.arange(1, 20)
        buckets = np.split(
            np.argsort(-np.linalg.norm(items, axis=1)), splits[splits < len(items)]
        )
        self._bands = [self._group(bucket, eigenvalues) for bucket in buckets]
        self.scored = 0

    def _group(self, items: np.ndarray, eigenvalues: np.ndarray) -> _ItemGroup:
        points, children = self._turned[items], []
        low, high = points.min(axis=0), points.max(axis=0)
        if len(items) > LEAF_ITEMS:
            sorted_items = items[
                points[:, (points.var(axis=0) * eigenvalues).argmax()].argsort()
            ]
            children = [
                self._group(half, eigenvalues)
                for half in np.array_split(sorted_items, 2)
            ]
        centre = (low + high) / 2
        radius, max_norm = (
            np.linalg.norm(x, axis=1).max() for x in (points - centre, points)
        )
        return _ItemGroup(centre, (high - low) / 2, radius, max_norm, items, children)

    def contenders(
        self,
        users: np.ndarray,
        excluded: tuple[np.ndarray, np.ndarray],
        count: int,
        floors: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return user indices, item indices and scores covering each user's top ``count``, with ties.

        ``floors`` sets a minimum score per user; NaN means no minimum.
        """
        rotated_users = users @ self._axes
        norms = np.linalg.norm(users, axis=1)
        # Running top-k scores per user, with the k-th best in column 0.
        top_scores = np.full((len(users), count), -np.finfo(float).max)
        if floors is not None:
            top_scores = np.fmax(top_scores, floors[:, None])
        item_order = excluded[1].argsort()
        excluded_users = excluded[0][item_order]
        excluded_offsets = excluded[1][item_order].searchsorted(
            np.arange(len(self._items) + 1)
        )
        candidates = [(*np.empty((2, 0), np.intp), np.empty(0))]

        def compute_upper_bounds(node: _ItemGroup, rows: np.ndarray) -> np.ndarray:
            vectors, norm = rotated_users[rows], norms[rows]
            margin = np.minimum(np.abs(vectors) @ node.half_sides, norm * node.radius)
            norm_bound = norm * node.top_norm
            return (
                np.minimum(vectors @ node.centre + margin, norm_bound)
                + _SLACK * norm_bound
            )

        def score_leaf(items: np.ndarray, rows: np.ndarray) -> None:
            scores = np.einsum("uf,if->ui", users[rows], self._items[items])
            self.scored += scores.size
            lengths = excluded_offsets[items + 1] - excluded_offsets[items]
            excluded_rows = excluded_users[
                expand_runs(excluded_offsets[items], lengths)
            ]
            indices = rows.searchsorted(excluded_rows)
            is_match = rows.take(indices, mode="clip") == excluded_rows
            scores[
                indices[is_match], np.repeat(np.arange(len(items)), lengths)[is_match]
            ] = -np.inf

            has_candidate = scores.max(axis=1) >= top_scores[rows, 0]
            rows = rows[has_candidate]
            scores = scores[has_candidate]
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], scores]), -count
            )[:, -count:]
            row_idx, col_idx = np.nonzero(scores >= top_scores[rows, :1])
            candidates.append((rows[row_idx], items[col_idx], scores[row_idx, col_idx]))

        def visit(nodes: list[_ItemGroup], rows: np.ndarray) -> None:
            node_bounds = [(compute_upper_bounds(node, rows), node) for node in nodes]
            for upper_bounds, node in sorted(
                node_bounds, key=lambda pair: -pair[0].sum()
            ):
                if len(active_rows := rows[upper_bounds >= top_scores[rows, 0]]) == 0:
                    continue
                if node.halves:
                    visit(node.halves, active_rows)
                else:
                    score_leaf(node.items, active_rows)

        for root in self._bands:
            visit([root], np.arange(len(users)))
        rows, items, scores = map(np.concatenate, zip(*candidates))
        in_top_k = scores >= top_scores[rows, 0]
        return rows[in_top_k], items[in_top_k], scores[in_top_k]
