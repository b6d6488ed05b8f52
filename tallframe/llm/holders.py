"""Find which documents share keys, such as min-hashes or shingles, when each has many of them.

One row per key would cost far more than the key itself, so many keys are packed into each row.
Documents are grouped into bounded chunks. Each chunk pre-aggregates its keys, the partial
aggregates are merged by key bucket, and the totals for shared keys are joined back to their
chunks. Even for a hot key, a bucket receives only one entry from each chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallframe.limits import Limits
from tallframe.llm.texts import TextBatch, lengths_to_offsets
from tallframe.operators.partitions import Batches
from tallframe.scratch import ScratchTables, MaterializeFn
from tallframe.sources.local import as_schema

# Equal-length arrays keyed by column name.
Columns = dict[str, np.ndarray]
Rows = pa.Table | pa.RecordBatch

NO_HOLDER = np.iinfo(np.int64).min

_SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)
_BUCKETS_PER_TASK = 8
_MIN_BUCKET_KEYS = 1024


def pack_columns(offsets: np.ndarray, columns: Columns) -> dict[str, pa.Array]:
    """Pack numeric arrays into binary columns, with one row per pair of adjacent offsets."""
    return {
        name: TextBatch(values.view(np.uint8), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
        for name, values in zip(columns, map(np.ascontiguousarray, columns.values()))
    }


def unpack_columns(rows: Rows, names: Sequence[str], dtype: type = np.int64) -> Columns:
    """Unpack binary columns into flat numeric arrays, concatenated in row order."""
    return {
        name: np.frombuffer(b"".join(rows[name].to_pylist()), dtype) for name in names
    }


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values, including 0 and ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def cluster_by_chunk(df: DataFrame) -> DataFrame:
    """Repartition and sort so that the rows of each ``chunk`` are contiguous."""
    return df.repartition("chunk").sortWithinPartitions("chunk")


class SharedKeyTotals:
    """Corpus-wide aggregates for the keys of a chunk whose first and last documents differ."""

    def __init__(self, columns: Columns) -> None:
        self._keys = pa.array(columns.pop("key"))
        self._columns = columns

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, Columns]:
        """Return the positions of the shared keys in ``keys``, and their totals."""
        entries = (
            pc.index_in(pa.array(_scramble_keys(keys)), self._keys)
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(entries >= 0)
        return positions, {
            name: values[entries[positions]] for name, values in self._columns.items()
        }


def map_chunks_with_shared_keys(
    df: DataFrame,
    key_count: Column,
    key_stats_fn: Callable[[Rows], Columns],
    map_fn: Callable[[pa.Table, SharedKeyTotals], pa.Table],
    schema: str,
    scratch: ScratchTables,
    sum_cols: Sequence[str] = (),
    of_first: Sequence[str] = (),
) -> DataFrame:
    """Apply ``map_fn`` to each chunk with a shared key and materialize the rows as ``schema``.

    Args:
        df: A stored table in which the rows of each ``chunk`` are contiguous.
        key_count: Approximate number of keys in a row.
        key_stats_fn: Returns each ``key`` in a batch with its ``first_holder`` and ``last_holder``.
        sum_cols: Additional 64-bit columns from ``key_stats_fn`` to sum across documents.
        of_first: Additional columns taken from a key's first document, which must emit it only once.
    """
    limits = Limits.of(df.sparkSession)
    keys_per_bucket = max(_MIN_BUCKET_KEYS, limits.task_rows // _BUCKETS_PER_TASK)
    num_buckets = max(
        limits.cores,
        math.ceil((df.agg(F.sum(key_count)).first()[0] or 0) / keys_per_bucket),
    )
    names = ["key", "first_holder", "last_holder", *sum_cols, *of_first]
    packed_schema = ", ".join(["chunk long", *(f"{name} binary" for name in names)])
    output_schema = to_arrow_schema(as_schema(schema))

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in batches:
            chunks = batch["chunk"].to_numpy()
            for start, end in pairwise(run_boundaries(chunks)):
                stats, _ = _merged(
                    _with_scrambled_key(key_stats_fn(batch[start:end])), of_first
                )
                bucket = (stats["key"] >> 32) * num_buckets >> 32
                offsets = run_boundaries(bucket)
                id_cols = {"bucket": bucket[offsets[:-1]]}
                id_cols["chunk"] = np.full(len(offsets) - 1, chunks[start])
                yield pa.record_batch(
                    id_cols | pack_columns(offsets, {n: stats[n] for n in names})
                )

    def merge_bucket(partials: pa.Table) -> pa.Table:
        totals, group_ids = _merged(unpack_columns(partials, names), of_first)
        is_shared = (totals["last_holder"] > totals["first_holder"])[group_ids]
        offsets = lengths_to_offsets(is_shared)[
            lengths_to_offsets(pc.binary_length(partials["key"]).to_numpy() // 8)
        ]
        group_ids = group_ids[is_shared]
        packed_totals = pack_columns(
            offsets, {name: totals[name][group_ids] for name in names}
        )
        return pa.table({"chunk": partials["chunk"]} | packed_totals).filter(
            np.diff(offsets) > 0
        )

    def map_chunk(chunk_rows: pa.Table, totals: pa.Table) -> pa.Table:
        if not len(totals):
            return output_schema.empty_table()
        return (
            map_fn(chunk_rows, SharedKeyTotals(unpack_columns(totals, names)))
            .select(output_schema.names)
            .cast(output_schema)
        )

    def map_chunks(filter_to_pass: MaterializeFn) -> DataFrame:
        grouped_rows, grouped_totals = (
            filter_to_pass(side, "chunk").groupBy("chunk") for side in (df, totals_df)
        )
        return grouped_rows.cogroup(grouped_totals).applyInArrow(map_chunk, schema)

    partials_df = df.mapInArrow(pre_aggregate, f"bucket long, {packed_schema}")
    totals_df = scratch.store(
        partials_df.groupBy("bucket").applyInArrow(merge_bucket, packed_schema)
    )
    result = scratch.store_in_passes(
        map_chunks, scratch.passes_for(num_buckets * keys_per_bucket)
    )
    scratch.release(totals_df)
    return result


def _scramble_keys(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to distribute keys evenly, since min-hash values are skewed."""
    return (keys.view(np.uint64) * _SCRAMBLE).view(np.int64)


def _with_scrambled_key(stats: Columns) -> Columns:
    return stats | {"key": _scramble_keys(stats["key"])}


def _merged(stats: Columns, of_first: Sequence[str]) -> tuple[Columns, np.ndarray]:
    """Aggregate by key, returning the totals in key order and each input row's index into them."""
    order = stats["key"].argsort()
    boundaries = run_boundaries(stats["key"][order])
    group_ids = np.empty(len(order), np.int64)
    unique_rows = order[boundaries[:-1]]
    group_ids[order] = np.arange(len(unique_rows)).repeat(np.diff(boundaries))
    duplicate_rows = np.delete(order, boundaries[:-1])
    merged = {name: values[unique_rows] for name, values in stats.items()}
    targets = group_ids[duplicate_rows]
    reducers = {"first_holder": np.minimum, "last_holder": np.maximum}
    for name in stats.keys() - {"key", *of_first}:
        reducers.get(name, np.add).at(
            merged[name], targets, stats[name][duplicate_rows]
        )
    first_doc_rows = duplicate_rows[
        stats["first_holder"][duplicate_rows] == merged["first_holder"][targets]
    ]
    for name in of_first:
        merged[name][group_ids[first_doc_rows]] = stats[name][first_doc_rows]
    return merged, group_ids
