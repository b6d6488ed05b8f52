"""Exact frequent itemset mining.

When the candidates fit within the broadcast limit, Apriori counts them level by level on bitmaps
with one bit per basket and frequent item, so baskets are never shuffled. Larger searches fall
back to Spark's distributed FP-growth.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.limits import Limits
from tallframe.linalg.arrays import list_lengths
from tallframe.operators.partitions import Batches, cached, fold_partitions
from tallframe.sources.local import create_local_dataframe
from tallframe.storage import materialize

# Sorted indices into the list of frequent items.
_Itemset = tuple[int, ...]

# Approximate cost of one candidate, measured in broadcast values.
_VALUES_PER_CANDIDATE = 16
_CANDIDATE_BATCH_SIZE = 4096


def min_support_count(min_support: float, total: int) -> int:
    """Return ``ceil(min_support * total)`` exactly. With floats, 0.07 of 100 would round up to 8."""
    return math.ceil(Fraction(str(min_support)) * total)


@dataclass(frozen=True)
class CachedBaskets:
    """Cached ``rows`` whose ``basket`` has distinct, non-null items, along with the row count."""

    rows: DataFrame
    count: int


@contextmanager
def cached_baskets(baskets: DataFrame) -> Iterator[CachedBaskets]:
    """Cache non-null baskets for mining and downstream use, dropping null and duplicate items."""
    distinct_items = F.array_except("basket", F.array(F.lit(None)))
    with cached(
        baskets.filter(F.isnotnull("basket")).withColumn("basket", distinct_items)
    ) as cached_df:
        yield CachedBaskets(cached_df, cached_df.count())


def frequent_itemsets(
    baskets: DataFrame | CachedBaskets, min_support: float = 0.2, items: str = "basket"
) -> DataFrame:
    """Return the sorted ``items`` and ``freq`` of every itemset that meets ``min_support``.

    Each item is counted once per basket. Null items and null baskets are ignored.
    """
    if not 0.0 < min_support <= 1.0:
        raise ValueError(f"min_support must lie in (0, 1], not {min_support}")
    if not isinstance(baskets, CachedBaskets):
        with cached_baskets(
            baskets.select(F.col(items).alias("basket"))
        ) as prepared_baskets:
            return frequent_itemsets(prepared_baskets, min_support)
    baskets_df = baskets.rows.select(F.col(items).alias("items"))
    min_count = min_support_count(min_support, baskets.count)
    itemsets = _run_apriori(baskets_df, min_count)
    if itemsets is not None:
        schema = f"items {baskets_df.schema[0].dataType.simpleString()}, freq long"
        return create_local_dataframe(baskets_df.sparkSession, itemsets, schema)
    support = (min_count - 0.5) / baskets.count
    num_partitions = Limits.of(baskets_df.sparkSession).busy_partitions
    # Pass the cached DataFrame directly; otherwise FP-growth would cache its own copy.
    model = FPGrowth(
        itemsCol=items, minSupport=support, numPartitions=num_partitions
    ).fit(baskets.rows)
    return materialize(
        model.freqItemsets.select(F.sort_array("items").alias("items"), "freq")
    )


def _run_apriori(
    baskets_df: DataFrame, min_count: int
) -> list[tuple[list, int]] | None:
    """Return frequent itemsets and their counts, or None once candidates exceed the broadcast limit."""
    max_candidates = (
        Limits.of(baskets_df.sparkSession).broadcast_values // _VALUES_PER_CANDIDATE
    )
    item_counts_df = (
        baskets_df.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    frequent_items = (
        item_counts_df.filter(F.col("count") >= min_count)
        .orderBy("item")
        .limit(max_candidates + 1)
        .toArrow()
    )
    if math.comb(frequent_items.num_rows + 1, 2) > max_candidates:
        return None

    level = {
        (idx,): count for idx, count in enumerate(frequent_items["count"].to_pylist())
    }
    itemset_counts = dict(level)
    with cached(
        baskets_df.mapInArrow(
            partial(_build_item_bitmaps, frequent_items["item"]), "bits binary"
        )
    ) as bitmaps_df:
        while candidates := list(
            itertools.islice(_generate_candidates(level), max_candidates + 1)
        ):
            if len(itemset_counts) + len(candidates) > max_candidates:
                return None
            count = partial(
                _count_candidates, frequent_items.num_rows, np.array(candidates)
            )
            counts = fold_partitions(
                bitmaps_df, count, np.add, len(candidates)
            ).tolist()
            level = {
                itemset: n for itemset, n in zip(candidates, counts) if n >= min_count
            }
            itemset_counts |= level
    item_values = frequent_items["item"].to_pylist()
    return [
        ([item_values[idx] for idx in itemset], count)
        for itemset, count in itemset_counts.items()
    ]


def _generate_candidates(level: dict[_Itemset, int]) -> Iterator[_Itemset]:
    """Yield the (k+1)-itemsets whose k-subsets are all in ``level``, which must be sorted."""
    for _, prefix_group in itertools.groupby(level, lambda itemset: itemset[:-1]):
        for first, second in itertools.combinations(prefix_group, 2):
            candidate = (*first, second[-1])
            if all(
                subset in level
                for subset in itertools.combinations(candidate, len(first))
            ):
                yield candidate


def _build_item_bitmaps(common: pa.ChunkedArray, batches: Batches) -> Batches:
    """Yield a bit matrix per batch, with one row per frequent item, padded to 64-bit words."""
    for batch in batches:
        item_idx = (
            pc.index_in(pc.list_flatten(batch[0]), common)
            .fill_null(len(common))
            .to_numpy()
        )
        basket_idx = np.repeat(np.arange(batch.num_rows), list_lengths(batch[0]))
        bitmaps = np.zeros((len(common) + 1, 64 * math.ceil(batch.num_rows / 64)), bool)
        bitmaps[item_idx, basket_idx] = True
        yield pa.record_batch({"bits": [np.packbits(bitmaps[:-1]).tobytes()]})


def _count_candidates(
    items: int, candidates: np.ndarray, batches: Batches
) -> Iterator[np.ndarray]:
    chunks = np.array_split(
        candidates, math.ceil(len(candidates) / _CANDIDATE_BATCH_SIZE)
    )
    for bits in (bits for batch in batches for bits in batch[0].to_pylist()):
        words = np.frombuffer(bits, np.uint64).reshape(items, -1)
        intersections = (np.bitwise_and.reduce(words[chunk.T]) for chunk in chunks)
        yield np.concatenate(
            [np.bitwise_count(bitmaps).sum(axis=1) for bitmaps in intersections]
        )
