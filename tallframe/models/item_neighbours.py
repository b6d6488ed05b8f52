"""Item-based collaborative filtering (Sarwar et al., 2001)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallframe.limits import Limits
from tallframe.linalg.arrays import expand_runs, list_lengths, starts_of
from tallframe.linalg.similarity import nearest_columns
from tallframe.linalg.tallies import (
    RANK_DECIMALS,
    contenders,
    portions,
    rank_within_groups,
    sum_by_key,
)
from tallframe.operators.joins import lookup_join
from tallframe.operators.partitions import Batches
from tallframe.side_tables import SideTable, tasks_can_scan
from tallframe.sources.local import as_schema
from tallframe.storage import materialize, store

_TALLY_SCHEMA = "item_rank int not null, item_id long, score double, n_votes long"


def recommend_by_neighbours(
    ratings: DataFrame, neighbours: int = 10, count: int = 10
) -> DataFrame:
    """Return each user's top ``count`` items as ``(user_id, item_rank, item_id, score, n_votes)``.

    ``ratings`` must have one ``(user_id, item_id, rating)`` row per user-item pair. Each rating
    votes for its item's nearest neighbours with a weight of rating times cosine similarity.
    Already rated items are excluded, and ties are broken by the lowest item ID.
    """
    ratings = materialize(ratings.select("user_id", "item_id", "rating"))
    similarity_df = nearest_columns(
        ratings.toDF("row_idx", "col_idx", "cell_value"), neighbours
    )
    neighbour_list = F.collect_list(
        F.struct(F.col("col_b").alias("item_id"), "cosine")
    ).alias("near")
    lists = store(
        similarity_df.groupBy(F.col("col_a").alias("item_id")).agg(neighbour_list)
    )
    spark = ratings.sparkSession
    num_lists = lists.count()
    if tasks_can_scan(spark, num_lists):
        num_partitions = Limits.of(spark).tasks_for(ratings.count())
        rank_candidates = partial(
            _rank_candidates_in_partition, SideTable.of(lists), count
        )
        schema = StructType([ratings.schema["user_id"], *as_schema(_TALLY_SCHEMA)])
        return ratings.repartition(num_partitions, "user_id").mapInArrow(
            rank_candidates, schema
        )
    scores_df = _aggregate_votes_with_join(ratings, lists, 2 * neighbours * num_lists)
    rank_window = Window.partitionBy("user_id").orderBy(
        -F.round("score", RANK_DECIMALS), "item_id"
    )
    rank = F.row_number().over(rank_window).alias("item_rank")
    ranked_df = scores_df.select("user_id", rank, "item_id", "score", "n_votes")
    return ranked_df.where(F.col("item_rank") <= count)


def _aggregate_votes_with_join(
    ratings: DataFrame, lists: DataFrame, num_values: int
) -> DataFrame:
    """Aggregate votes for each user's unrated items. Scales to any number of neighbour ``lists``."""
    joined_df = lookup_join(ratings, lists, ["item_id"], table_values=num_values)

    # Emit a null vote for the rated item itself so it can be excluded without an anti-join.
    rated_marker = F.struct("item_id", F.lit(None).cast("double").alias("cosine"))
    votes_df = joined_df.select(
        "user_id", "rating", F.inline(F.array_append("near", rated_marker))
    )
    scores_df = votes_df.groupBy("user_id", "item_id").agg(
        F.sum(F.col("rating") * F.col("cosine")).alias("score"),
        F.count("*").alias("n_votes"),
        F.every(F.isnotnull("cosine")).alias("is_new"),
    )
    return scores_df.where("is_new")


def _rank_candidates_in_partition(
    lists: SideTable, count: int, batches: Batches
) -> Batches:
    """Rank candidates without shuffling votes or scores. Ratings must be partitioned by user."""
    if not (batches := list(batches)):
        return
    ratings = pa.Table.from_batches(batches).sort_by("user_id")
    users = (
        ratings["user_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    user_codes = users.indices.to_numpy()
    values = ratings["rating"].cast(pa.float64()).to_numpy()
    item_codes, items = pd.factorize(ratings["item_id"].cast(pa.int64()).to_numpy())
    offsets, lengths, neighbour_ids, cosines = _lookup_neighbour_lists(items, lists)

    for chunk in portions(user_codes, lengths[item_codes] + 1):
        rated_codes = item_codes[chunk]
        first_user = user_codes[chunk.start]
        entry_idx = expand_runs(offsets[rated_codes], lengths[rated_codes])
        sizes = lengths[rated_codes]
        codes, ids = pd.factorize(
            np.concatenate([items[rated_codes], neighbour_ids[entry_idx]])
        )
        key_offsets = (user_codes[chunk] - first_user).astype(np.int64) * len(ids)
        votes = values[chunk].repeat(sizes) * cosines[entry_idx]
        keys, n_votes, scores = sum_by_key(
            key_offsets.repeat(sizes) + codes[len(rated_codes) :], votes
        )
        unrated_idx = np.flatnonzero(
            ~pd.Index(keys).isin(key_offsets + codes[: len(rated_codes)])
        )
        indices, ranks = _top_k_per_user(
            keys[unrated_idx], scores[unrated_idx], ids, count
        )
        top_idx = unrated_idx[indices]
        user_idx, item_idx = np.divmod(keys[top_idx], len(ids))
        user_ids = users.dictionary.take(user_idx + first_user)
        columns = [user_ids, ranks, ids[item_idx], scores[top_idx], n_votes[top_idx]]
        yield pa.record_batch(
            columns, ["user_id", "item_rank", "item_id", "score", "n_votes"]
        )


def _lookup_neighbour_lists(
    items: np.ndarray, lists: SideTable
) -> tuple[np.ndarray, ...]:
    """Return each item's neighbour list offset and length, plus the flattened IDs and cosines."""
    matches = [(*np.empty((3, 0), np.int64), np.empty(0))]
    for indices, batch in lists.matches("item_id", items):
        fields = batch["near"].flatten().flatten()
        matches.append((indices, list_lengths(batch["near"]), *map(np.asarray, fields)))
    indices, sizes, ids, cosines = map(np.concatenate, zip(*matches))
    offsets, lengths = np.zeros((2, len(items)), np.int64)
    offsets[indices], lengths[indices] = starts_of(sizes), sizes
    return offsets, lengths, ids, cosines


def _top_k_per_user(
    keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each user's top ``count`` scores.

    ``keys`` must be sorted by user, then item.
    """
    candidate_idx = contenders(keys // len(ids), scores, count)
    users, items = np.divmod(keys[candidate_idx], len(ids))
    order, ranks = rank_within_groups(users, scores[candidate_idx], ids[items])
    return candidate_idx[order[ranks <= count]], ranks[ranks <= count]
