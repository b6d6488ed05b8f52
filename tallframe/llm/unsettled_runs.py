"""Find exact duplicate passages that comparing a candidate with a single source would miss.

A run is an n-gram of the minimum passage length. It is a duplicate candidate if all its min-hashes
occur earlier, which is common in a large corpus because most short phrases do. The first documents
with those phrases may not contain the n-gram even though another document does. Each candidate
n-gram missing from its source is therefore emitted with a 64-bit digest, which serves as the join
key. N-grams found in the source add no cost here.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallframe.llm.alignment import Match
from tallframe.llm.holders import (
    NO_HOLDER,
    Columns,
    Rows,
    SharedKeyTotals,
    pack_columns,
    unpack_columns,
    map_chunks_with_shared_keys,
)
from tallframe.operators.joins import lookup_join
from tallframe.scratch import ScratchTables

# ``wanted`` is 1 if the n-gram still needs a source, and 0 if it can only serve as one.
RUN_COLUMNS = ("doc_id", "start", "digest", "wanted")
PACKED_RUNS_SCHEMA = "chunk long, size long, runs binary"

_RUNS_PER_ROW, _RUNS_PER_CHUNK = 128, 2**18
_RUN_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


class Excerpt(NamedTuple):
    """A document's shingle hashes, starting at word offset ``origin``."""

    doc_id: int
    origin: int
    shingles: np.ndarray

    def runs(self, width: int) -> np.ndarray:
        """Return a ``RUN_COLUMNS`` row per window of ``width`` shingles, with ``wanted`` = 0."""
        rows = np.zeros(
            (max(0, len(self.shingles) - width + 1), len(RUN_COLUMNS)), np.int64
        )
        if len(rows):
            doc_id, start, digest, _ = rows.T
            doc_id[:], start[:] = self.doc_id, np.arange(
                self.origin, self.origin + len(rows)
            )
            digest[:] = np.correlate(
                self.shingles, np.full(width, _RUN_FACTOR).cumprod()
            )
        return rows


def find_unmatched_runs(
    target: Excerpt,
    source: Excerpt,
    matches: list[Match],
    candidates: range,
    width: int,
) -> np.ndarray:
    """Return ``RUN_COLUMNS`` rows for n-grams starting in ``candidates`` that the source lacks.

    If repetitive text caused ``matches`` to miss a shared n-gram, both occurrences are included.
    """
    if not matches:
        # A shared n-gram would have produced a match, so none of them occur in the source.
        first, end = (
            max(0, pos - target.origin) for pos in (candidates.start, candidates.stop)
        )
        shingles = target.shingles[first : end + width - 1]
        unmatched = Excerpt(target.doc_id, target.origin + first, shingles).runs(width)
        unmatched[:, RUN_COLUMNS.index("wanted")] = 1
        return unmatched
    runs = target.runs(width)
    source_runs = source.runs(width)
    (_, start, digest, needs_source), (_, _, source_digest, _) = runs.T, source_runs.T
    needs_source[:] = 1
    for match in matches:
        needs_source[match.start : match.stop - width + 1] = 0

    order = source_digest.argsort(kind="stable")
    low, high = (
        source_digest.searchsorted(digest, side, order) for side in ("left", "right")
    )
    unmatched = (low == high) & (candidates.start <= start) & (start < candidates.stop)
    missed_match = (low < high) & (needs_source == 1)
    return np.concatenate(
        [runs[unmatched | missed_match], source_runs[order[low[missed_match]]]]
    )


def pack_runs(runs: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Pack ``RUN_COLUMNS`` rows into the columns of ``PACKED_RUNS_SCHEMA``."""
    offsets = np.append(np.arange(0, len(runs), _RUNS_PER_ROW), len(runs))
    chunk_ids = xxh3_64_intdigest(runs.tobytes()) // 4 + offsets[:-1] // _RUNS_PER_CHUNK
    metadata = {"chunk": chunk_ids, "size": np.diff(offsets)}
    return metadata | pack_columns(offsets * len(RUN_COLUMNS), {"runs": runs.ravel()})


def filter_repeated_ngrams(df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Keep the n-grams whose digest is marked ``wanted`` after the first document containing it.

    ``df`` is the materialized output of :func:`pack_runs`.
    """

    def unpack_runs(batch: Rows) -> Columns:
        runs = unpack_columns(batch, ["runs"])["runs"]
        return dict(zip(RUN_COLUMNS, runs.reshape(-1, len(RUN_COLUMNS)).T))

    def extract_keys(batch: Rows) -> Columns:
        runs = unpack_runs(batch)
        unmatched_ids = np.where(runs["wanted"] == 1, runs["doc_id"], NO_HOLDER)
        return {
            "key": runs["digest"],
            "first_holder": runs["doc_id"],
            "last_holder": unmatched_ids,
        }

    def filter_runs(batch: pa.Table, totals: SharedKeyTotals) -> pa.Table:
        runs = unpack_runs(batch)
        indices, _ = totals.of(runs["digest"])
        return pa.table({name: values[indices] for name, values in runs.items()})

    schema = ", ".join(f"{name} long" for name in RUN_COLUMNS)
    return map_chunks_with_shared_keys(
        df, F.col("size"), extract_keys, filter_runs, schema, scratch
    )


def find_duplicate_passages(runs: DataFrame, ngram_size: int) -> DataFrame:
    """Merge consecutive ``wanted`` n-grams that also occur in an earlier document into passages.

    Each n-gram is ``ngram_size`` words long. Each digest is reduced to its first occurrence before
    the shuffle, and skewed digests are salted.
    """
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("source")
    sources = runs.groupBy("digest").agg(first_occurrence)
    duplicates = lookup_join(runs.filter("wanted = 1"), sources, ["digest"])
    duplicates = duplicates.filter("doc_id > source.doc_id").selectExpr(
        "doc_id",
        "start",
        "source.doc_id AS source_doc_id",
        "source.start - start AS shift",
    )

    keys = "doc_id", "source_doc_id", "shift"
    island_id = F.col("start") - F.dense_rank().over(
        Window.partitionBy(*keys).orderBy("start")
    )
    bounds = F.min("start").alias("start"), (F.max("start") + ngram_size).alias("stop")
    passages = (
        duplicates.withColumn("stretch", island_id)
        .groupBy(*keys, "stretch")
        .agg(*bounds)
    )
    source_cols = (
        "source_doc_id",
        "start + shift AS source_start",
        "stop + shift AS source_stop",
    )
    return passages.selectExpr(
        "doc_id", "start", "stop", *source_cols, "1D AS similarity"
    )
