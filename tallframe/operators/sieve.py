"""Bloom filter joins between wide rows, such as documents, and a table too large to broadcast.

A Bloom filter needs a few bits per key while a hash table needs dozens of bytes, so far more keys
fit within the broadcast limit. Rows rejected by the filter have no match and are never shuffled.
All bits for a key are stored in one page (a blocked Bloom filter), so the filter can be represented
as a regular table (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters",
2007).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.limits import Limits
from tallframe.operators.joins import lookup_join
from tallframe.storage import store

# Each page is a Spark bitmap of 2**15 bits.
_PAGE_OFFSET_BITS = 15
_PAGE_BITS = 2**_PAGE_OFFSET_BITS
_NUM_HASHES = 3
# These give false positive rates of about 1 in 200 and 1 in 7, respectively.
_BITS_PER_KEY, _MIN_BITS_PER_KEY = 16, 4
_HASH = "_sieve_hash"
_PAGE = "_sieve_page"
_BITMAP = "_sieve_bitmap"


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    max_distinct_keys: int,
    lookup_value_count: int,
    hot_keys: bool = False,
) -> DataFrame:
    """Perform an exact equi-join, shuffling as few rows of ``df`` as the broadcast limit allows.

    Args:
        how: ``inner``, ``left`` or ``left_anti``. The last two may scan ``df`` twice.
        max_distinct_keys: Upper bound on the number of distinct join keys in ``lookup_df``.
        lookup_value_count: Number of values in ``lookup_df``. If this is within the broadcast
            limit, ``lookup_df`` is broadcast directly.
        hot_keys: Whether to salt skewed join keys in ``df``, as in :func:`lookup_join`.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"a sieve serves inner, left and left anti joins, not {how!r}")
    if Limits.of(df.sparkSession).can_broadcast(lookup_value_count):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    candidate_df, unmatched_df = split_by_bloom_filter(
        df, lookup_df, join_keys, max_distinct_keys
    )
    if hot_keys:
        joined = lookup_join(candidate_df, lookup_df, join_keys, how)
    else:
        joined = candidate_df.join(lookup_df, list(join_keys), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_distinct_keys: int,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may have a match in ``lookup_df`` and rows that cannot.

    If a Bloom filter within the broadcast limit would be too saturated to be useful, all rows are
    returned as candidates.
    """
    if df.select(*join_keys).dtypes != lookup_df.select(*join_keys).dtypes:
        raise ValueError(
            "keys of different types would hash differently; cast one side"
        )
    limits = Limits.of(df.sparkSession)
    target_page_count = max(
        1, math.ceil(max_distinct_keys * _BITS_PER_KEY / _PAGE_BITS)
    )
    page_count = min(target_page_count, limits.broadcast_values * 64 // _PAGE_BITS)
    if page_count * _PAGE_BITS <= max_distinct_keys * _MIN_BITS_PER_KEY:
        return df, df.limit(0)

    key_hash = F.xxhash64(*join_keys).alias(_HASH)
    page_id = F.pmod(F.xxhash64(_HASH), F.lit(page_count))
    bit_positions = [
        F.shiftright(_HASH, hash_index * _PAGE_OFFSET_BITS)
        .bitwiseAND(_PAGE_BITS - 1)
        .cast("int")
        for hash_index in range(_NUM_HASHES)
    ]
    # Repartition hashes before aggregating, or every task would shuffle its own full-size filter.
    bloom_df = store(
        lookup_df.select(key_hash)
        .withColumn(_PAGE, page_id)
        .repartition(limits.tasks_for(max_distinct_keys), _PAGE)
        .select(_PAGE, F.explode(F.array(*bit_positions)).alias("place"))
        .groupBy(_PAGE)
        .agg(F.bitmap_construct_agg("place").alias(_BITMAP))
    )
    probe_df = df.select("*", key_hash).join(
        F.broadcast(bloom_df), page_id == F.col(_PAGE), "left"
    )
    is_hit = F.coalesce(
        reduce(operator.and_, map(_is_bit_set, bit_positions)), F.lit(False)
    )
    hit_df, miss_df = (
        probe_df.filter(c).drop(_HASH, _PAGE, _BITMAP) for c in (is_hit, ~is_hit)
    )
    return hit_df, miss_df


def _is_bit_set(place: Column) -> Column:
    hex_byte = F.hex(F.substring(_BITMAP, F.shiftright(place, 3) + 1, 1))
    return F.getbit(F.conv(hex_byte, 16, 10).cast("int"), place % 8) == 1
