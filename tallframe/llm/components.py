"""Connected components using joins and aggregations, for graphs with very large components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallframe.operators.joins import lookup_join
from tallframe.storage import RollingCheckpoints


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two long columns. In each iteration, a node's parent is its smallest
    neighbour with a lower id. The edge to the parent is redirected to the grandparent, and every
    other edge to the parents of its endpoints, until only stars remain (Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019). Adjacency lists are never
    collected: minima are aggregated before the shuffle, and the edges of high-degree nodes are
    salted across many tasks.
    """
    checkpoints = RollingCheckpoints()
    edges = checkpoints.store(
        input_edges.select(*_order_endpoints(*input_edges.columns)).filter("high > low")
    )
    # An iteration may merge edges, but never adds any or removes a component's last edge.
    max_edges = edges.count()
    while max_edges:
        is_parent_edge = F.col("low") == F.col("above_high")
        upper = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
        num_updates = F.count_if(~is_parent_edge | F.isnotnull("above_low")).alias(
            "moves"
        )
        observation = Observation()
        updated = _with_parents(edges, max_edges).observe(observation, num_updates)
        updated = updated.select(
            *_order_endpoints(upper, F.coalesce("above_low", "low"))
        ).filter("high > low")
        edges = checkpoints.store(updated.distinct())
        if observation.get["moves"] == 0:
            break
    return edges.toDF("node", "root")


def _with_parents(edges: DataFrame, max_edges: int) -> DataFrame:
    """Add each endpoint's parent as ``above_high`` and ``above_low`` (null for a root)."""
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = edges
    for endpoint in ("high", "low"):
        lookup = parents.toDF(endpoint, f"above_{endpoint}")
        joined = lookup_join(
            joined, lookup, [endpoint], "left", keyed_like=edges, frame_rows=max_edges
        )
    return joined


def _order_endpoints(src: Column | str, dst: Column | str) -> list[Column]:
    return [F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")]
