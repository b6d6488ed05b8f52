"""Tests for shard replication and candidate pruning in the top-k recommendation search."""

from __future__ import annotations

import numpy as np

from tallframe.limits import Limits
from tallframe.models.item_tree import ItemTree
from tallframe.models.recommendation import choose_replication_factor


def test_replicated_shard_size_does_not_exceed_query_count():
    limits = Limits(
        task_rows=2_000_000, broadcast_values=0, cores=12, shuffle_partitions=12
    )
    for num_queries in (0, 6_000_000, 600_000_000):
        replicas = choose_replication_factor(
            limits, num_queries, shard_size=200_000, values_per_visit=50
        )
        assert num_queries / 2 <= replicas * 200_000 <= num_queries


def test_later_shard_prunes_candidates_below_top_k_threshold():
    users = np.ones((3, 1))
    items = np.arange(100.0)[:, None]
    no_exclusions = (np.empty(0, int), np.empty(0, int))
    min_scores = np.array([98, 100, np.nan])
    user_indices, item_indices, _ = ItemTree(items, users).contenders(
        users, no_exclusions, 3, min_scores
    )
    assert sorted(zip(user_indices, item_indices)) == [
        (0, 98),
        (0, 99),
        (2, 97),
        (2, 98),
        (2, 99),
    ]
