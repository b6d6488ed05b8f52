"""Exact top-k recommendation of unrated items from a factor model, without scoring every pair.

A score is bounded by the product of the item and user norms, so items are sharded by descending
norm. The first shard is searched for every user, and later shards only if they could still reach
the user's k-th best score (the length pruning of Teflioudi et al., 2015). Within a shard, items
are also grouped by direction, and most groups are pruned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallframe.functions.scalars import constant_array, count_below
from tallframe.functions.vectors import dot
from tallframe.limits import Limits
from tallframe.linalg.arrays import as_matrix, list_lengths
from tallframe.models.factorization import FactorModel
from tallframe.models.item_tree import ItemTree
from tallframe.operators.joins import lookup_join
from tallframe.operators.ordering import with_row_index
from tallframe.operators.rows import expand_range
from tallframe.storage import materialize

# Computing this many scores costs about as much CPU time as processing one row.
_SCORES_PER_ROW = 256
# Packed values are cheaper than rows, so a task can hold this many times its row limit.
_VALUES_PER_ROW = 8
_USER_BATCH_SIZE = 2**15
# Prevents floating-point error from pruning an item tied with the k-th best score.
_TOLERANCE_FACTOR = 1 + 1e-9


def recommend(model: FactorModel, rated_df: DataFrame, count: int = 10) -> DataFrame:
    """Return each user's top ``count`` items as ``(user_id, item_rank, item_id, prediction)``.

    Ties are broken by the lower item ID.

    Args:
        rated_df: The ``(user_id, item_id)`` pairs to exclude from the recommendations.
    """
    catalogue = _ShardedCatalogue.of(model, rated_df)
    users_df = model.users.to_frame().withColumnRenamed("id", "user_id")
    initial_queries_df = users_df.withColumns(
        {"shard": F.lit(0), "last_place": F.lit(-math.inf)}
    )
    candidates_df = catalogue.search(initial_queries_df, {0: model.users.count}, count)
    if len(catalogue.top_norms) > 1:
        candidates_df = materialize(candidates_df)
        queries_df = catalogue.further_visits(users_df, candidates_df, count)
        users_per_shard = dict(queries_df.groupBy("shard").count().collect())
        candidates_df = candidates_df.union(
            catalogue.search(queries_df, users_per_shard, count)
        )

    rank_window = Window.partitionBy("user_id").orderBy(F.desc("prediction"), "item_id")
    item_rank = F.row_number().over(rank_window).alias("item_rank")
    ranked_df = candidates_df.select("user_id", item_rank, "item_id", "prediction")
    return ranked_df.filter(F.col("item_rank") <= count)


def choose_replication_factor(
    limits: Limits, user_count: int, shard_size: int, values_per_visit: float
) -> int:
    """Return the number of shard replicas needed to fit task memory and use available cores."""
    tasks_for_memory = math.ceil(
        user_count * values_per_visit / (limits.task_rows * _VALUES_PER_ROW)
    )
    tasks_for_cpu = limits.tasks_for(
        user_count * (values_per_visit + shard_size / _SCORES_PER_ROW)
    )
    parallelism = min(tasks_for_cpu, limits.cores)
    return parallelism * math.ceil(tasks_for_memory / parallelism)


@dataclass(frozen=True)
class _ShardedCatalogue:
    """Item factors partitioned into shards that each fit in one task.

    Attributes:
        items: Rows of ``(item_id, vector, shard)``.
        exclusions: The ``excluded`` items per ``user_id`` and ``shard``, bounded by the shard size.
        top_norms: The maximum item norm of each shard, in descending order.
        mean_rated: The mean number of rated pairs per user.
    """

    items: DataFrame
    exclusions: DataFrame
    top_norms: list[float]
    shard_size: int
    rank: int
    mean_rated: float

    @classmethod
    def of(cls, model: FactorModel, rated_df: DataFrame) -> _ShardedCatalogue:
        rank = model.items.width
        item_count = model.items.count
        shard_size = min(
            item_count, math.ceil(Limits.of(rated_df.sparkSession).task_rows / rank)
        )
        items_df = model.items.to_frame().withColumnRenamed("id", "item_id")
        rated_df = rated_df.select("user_id", "item_id")
        mean_rated = rated_df.count() / max(1, model.users.count)
        if shard_size == item_count:
            items_df, rated_df = (
                df.withColumn("shard", F.lit(0)) for df in (items_df, rated_df)
            )
            top_norms = [math.inf]
        else:
            norms_df = items_df.withColumn("norm", F.sqrt(dot("vector", "vector")))
            indexed_df = with_row_index(norms_df, [-F.col("norm"), "item_id"], "place")
            items_df = materialize(
                indexed_df.withColumn(
                    "shard", (F.col("place") / shard_size).cast("int")
                )
            )
            first_rows = (
                items_df.filter(F.col("place") % shard_size == 0)
                .select("norm")
                .collect()
            )
            top_norms = sorted((row.norm for row in first_rows), reverse=True)
            shards_df = items_df.select("item_id", "shard")
            rated_df = lookup_join(
                rated_df, shards_df, ["item_id"], table_values=2 * item_count
            )
        exclusions_df = rated_df.groupBy("user_id", "shard").agg(
            F.collect_set("item_id").alias("excluded")
        )
        items_df = items_df.select("item_id", "vector", "shard")
        return cls(items_df, exclusions_df, top_norms, shard_size, rank, mean_rated)

    def further_visits(
        self, users_df: DataFrame, candidates_df: DataFrame, count: int
    ) -> DataFrame:
        """Return one row per user and remaining shard that could improve the user's top-k.

        ``last_place`` is the k-th best score so far, or null with fewer than ``count`` candidates.
        """
        kth_score = F.when(F.count("*") >= count, F.min("prediction")).alias(
            "last_place"
        )
        min_norm = F.try_divide(
            "last_place", _TOLERANCE_FACTOR * F.sqrt(dot("vector", "vector"))
        )
        shard_norms = self.top_norms[:0:-1]
        last_shard = len(shard_norms) - count_below(
            constant_array(shard_norms), min_norm, len(shard_norms)
        )
        thresholds_df = users_df.join(
            candidates_df.groupBy("user_id").agg(kth_score), "user_id", "left"
        )
        shard_ranges_df = materialize(
            thresholds_df.withColumn("last_shard", last_shard)
        )
        return expand_range(shard_ranges_df, F.lit(1), "last_shard", "shard").drop(
            "last_shard"
        )

    def search(
        self, queries_df: DataFrame, users_per_shard: dict[int, int], count: int
    ) -> DataFrame:
        """Return the top ``count`` items for each (user, shard) pair in ``queries_df``."""
        limits = Limits.of(queries_df.sparkSession)
        values_per_query = self.rank + count + self.mean_rated
        replicas_per_shard = [
            choose_replication_factor(
                limits, users_per_shard.get(shard, 0), self.shard_size, values_per_query
            )
            for shard in range(len(self.top_norms))
        ]
        replicas = constant_array(replicas_per_shard, "int")[F.col("shard")]
        task_end = constant_array(np.cumsum(replicas_per_shard).tolist(), "int")[
            F.col("shard")
        ]

        users = queries_df.join(
            self.exclusions.filter(replicas > 0), ["user_id", "shard"], "left"
        )
        users = users.withColumn(
            "task", task_end - 1 - F.pmod(F.hash("user_id"), replicas)
        )
        items = self.items.filter(replicas > 0)
        items = items.withColumn(
            "task", F.explode(F.sequence(task_end - replicas, task_end - 1))
        )
        num_partitions = max(1, sum(replicas_per_shard))
        users, items = (
            df.repartitionById(num_partitions, "task").groupBy("task")
            for df in (users, items)
        )
        rank = self.rank
        return users.cogroup(items).applyInArrow(
            lambda user_table, item_table: _top_items_in_shard(
                user_table, item_table, rank, count
            ),
            "user_id long, item_id long, prediction double",
        )


def _top_items_in_shard(
    users: pa.Table, items: pa.Table, rank: int, count: int
) -> pa.Table:
    item_vectors = as_matrix(items["vector"], rank)
    item_ids = items["item_id"].to_numpy()
    user_vectors = as_matrix(users["vector"], rank)
    user_ids = users["user_id"].to_numpy()
    names = ["user_id", "item_id", "prediction"]
    if users.num_rows == 0:
        return pa.table([user_ids, item_ids[:0], np.empty(0)], names)
    tree = ItemTree(item_vectors, user_vectors)
    results = []
    for start in range(0, users.num_rows, _USER_BATCH_SIZE):
        batch = slice(start, start + _USER_BATCH_SIZE)
        exclusions = users["excluded"][batch]
        thresholds = users["last_place"][batch].to_numpy()
        excluded_idx = pc.index_in(
            pc.list_flatten(exclusions), pa.array(item_ids)
        ).to_numpy()
        excluded_pairs = (
            np.repeat(np.arange(len(exclusions)), list_lengths(exclusions)),
            excluded_idx,
        )
        user_idx, item_idx, scores = tree.contenders(
            user_vectors[batch], excluded_pairs, count, thresholds
        )
        order = np.lexsort((item_ids[item_idx], -scores, user_idx))
        item_ranks = np.arange(len(order)) - np.searchsorted(
            user_idx[order], user_idx[order]
        )
        top_k = order[item_ranks < count]
        columns = [
            user_ids[batch][user_idx[top_k]],
            item_ids[item_idx[top_k]],
            scores[top_k],
        ]
        results.append(pa.table(columns, names))
    return pa.concat_tables(results)
