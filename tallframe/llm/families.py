"""Compare ranges with all earlier sources that contain their probes, without a row per pair.

Variants of the same text form a family and share candidate sources. A family's ranges are split
into bounded batches (the ``team`` column), and a source is shuffled once per batch that probes it.
Each task computes a range's similarity bounds against many sources at once, and aligns only those
that could add to its passages. Families and batches affect only partitioning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallframe.limits import Limits
from tallframe.linalg.arrays import expand_runs
from tallframe.llm.alignment import (
    PASSAGE_SCHEMA,
    Match,
    compute_prefix_scores,
    similar_stretches,
)
from tallframe.llm.compact_windows import find_previous_occurrences, iter_shingle_hashes
from tallframe.llm.texts import lengths_to_offsets
from tallframe.operators.joins import lookup_join, many_to_many_join
from tallframe.scratch import ScratchTables, MaterializeFn
from tallframe.sources.local import as_schema, tuples_to_record_batch

# A range has its shingles from word ``start`` on, the positions of its probes, the ids of their
# posting lists (``wanted``), and its ``known`` passages (fields ``start`` to ``source_stop``).
_RANGE_TYPE = (
    "struct<doc_id: long, start: long, family: long, shingles: array<long>, "
    "probes: array<long>, wanted: array<long>, known: array<array<long>>>"
)
# ``offered`` identifies the posting lists in which the region precedes another document.
REGION_SCHEMA = f"doc_id long, start long, words long, offered array<long>, ranges array<{_RANGE_TYPE}>"

_REGION = ["doc_id", "start"]
_TILE = ["team", "part"]
# Number of full tiles that fit in one task's row budget, on the range side and the source side.
_TEAMS_PER_TASK, _PARTS_PER_TASK = 32, 4
_MIN_TILE_WORDS = 1024
_CELLS_AT_ONCE = 2**16


@dataclass(frozen=True)
class FamilyComparison:
    """Finds matching passages for probed ranges using the given passage search settings."""

    min_shingles: int
    shingle_words: int
    min_similarity: float

    def passages(
        self, regions: DataFrame, excerpts: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Materialize the passages for the ranges in ``regions``, pruning some nested ones.

        Args:
            regions: Rows matching ``REGION_SCHEMA``.
            excerpts: The ``doc_id``, ``start`` and ``excerpt`` of each region.
        """
        limits = Limits.of(regions.sparkSession)
        ranges = regions.select(F.inline("ranges"))
        batch_words = max(_MIN_TILE_WORDS, limits.task_rows // _TEAMS_PER_TASK)
        part_words = max(_MIN_TILE_WORDS, limits.task_rows // _PARTS_PER_TASK)
        batched_ranges = scratch.store(_assign_batches(ranges, batch_words))
        candidates = _find_candidate_regions(batched_ranges, regions, scratch)

        candidate_count, total_words = candidates.agg(
            F.count("*"), F.sum("words")
        ).first()
        part_counts = candidates.groupBy("team").agg(
            F.ceil(F.sum("words") / part_words).alias("parts")
        )
        part_counts = scratch.store(part_counts)
        lookup_size = 2 * part_counts.count()
        queries = lookup_join(
            batched_ranges.drop("wanted"),
            part_counts,
            ["team"],
            table_values=lookup_size,
        )
        queries = queries.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        sources = lookup_join(
            candidates, part_counts, ["team"], table_values=lookup_size
        )
        sources = sources.withColumn(
            "part", F.pmod(F.xxhash64(*_REGION), F.col("parts"))
        )
        texts = excerpts.select(*_REGION, "excerpt")
        sources = lookup_join(
            sources, texts, _REGION, keyed_like=candidates, frame_rows=candidate_count
        )

        combined = queries.unionByName(sources, allowMissingColumns=True).drop(
            "family", "parts", "words"
        )
        # A fixed partition count stops AQE from coalescing tiles based on their input size.
        num_partitions = max(
            limits.busy_partitions, math.ceil((total_words or 0) / part_words)
        )
        tiles = combined.repartition(num_partitions, *_TILE).groupBy(*_TILE)
        schema = to_arrow_schema(as_schema(PASSAGE_SCHEMA))

        def compare_tile(tile: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [tuples_to_record_batch(self._in_tile(tile), schema)]
            )

        result = scratch.store(tiles.applyInArrow(compare_tile, PASSAGE_SCHEMA))
        scratch.release(batched_ranges, candidates, part_counts)
        return result

    def _in_tile(self, tile: pa.Table) -> list[tuple]:
        tile = tile.sort_by([(name, "ascending") for name in _REGION])
        candidates, ranges = (
            tile.filter(tile[name].is_valid()) for name in ("excerpt", "shingles")
        )
        if not len(candidates):
            return []
        regions = candidates.select(_REGION).to_pylist()
        shingles = list(iter_shingle_hashes(candidates["excerpt"], self.shingle_words))
        rows = ranges.select([*_REGION, "known"]).to_pylist()
        for name in ("shingles", "probes"):
            for row, values in zip(rows, ranges[name].to_numpy()):
                row[name] = values
        origins = [(row["doc_id"], row["start"]) for row in regions]
        sources = SourceIndex(origins, shingles)
        return [
            match.as_passage(
                (row["doc_id"], row["start"]), origins[source_idx], self.shingle_words
            )
            for row in rows
            for source_idx, match in self.matches(row, sources)
        ]

    def matches(self, row: dict, sources: SourceIndex) -> Iterator[tuple[int, Match]]:
        """Yield a (source index, match) pair for each match of a range.

        A source is skipped if every match it could produce is contained in a longer passage, or
        equals a passage with an earlier source.
        """
        query = np.array(row["shingles"], np.int64).view(np.uint64)
        keys = sources.keys_of(query)
        is_new = find_previous_occurrences(query) < 0
        candidates, shifts = sources.holders(
            keys, np.array(row["probes"]), row["doc_id"]
        )
        if not len(candidates):
            return
        # For each start position, the minimum end position of a match that is not contained in any
        # passage, and the same bound when ties with a known passage are allowed.
        min_ends, min_tie_ends = np.tile(
            np.arange(len(query)) + self.min_shingles - 1, (2, 1)
        )
        tie_spans, shingle_words = [], self.shingle_words
        for start, stop, source_id, source_start, source_stop in row["known"]:
            first = start - row["start"]
            last = stop - row["start"] - shingle_words
            _update_min_reach(min_ends, first, last + 1)
            _update_min_reach(min_tie_ends, first, last)
            _update_min_reach(min_tie_ends, first + 1, last + 1)
            if first >= 0 and last < len(query):
                source_span = source_id, source_start, source_stop - shingle_words
                tie_spans.append(
                    (first, last, sources.rivals(keys[first : last + 1], *source_span))
                )
        span_starts, span_ends, tie_cutoffs = (
            np.array(tie_spans, np.int64).reshape(-1, 3).T
        )

        thresholds = (self.min_shingles, self.min_similarity)
        block_size = max(1, _CELLS_AT_ONCE // len(query))
        for block_start in range(0, len(candidates), block_size):
            block = candidates[block_start : block_start + block_size]
            before, through = sources.counts(keys, block)
            start_scores, end_scores = compute_prefix_scores(
                is_new, before, through, self.min_similarity
            )
            suffix_max = np.maximum.accumulate(end_scores[:, ::-1], axis=1)[:, ::-1]
            may_precede = block[:, None] < tie_cutoffs
            may_tie = (
                may_precede & (end_scores[:, span_ends] >= start_scores[:, span_starts])
            ).any(axis=1)
            pending = np.arange(len(block))
            while len(pending):
                ends = min_ends[min_ends < len(query)]
                may_add = (
                    suffix_max[pending][:, ends] >= start_scores[pending, : len(ends)]
                ).any(axis=1)
                pending = pending[may_add | may_tie[pending]]
                for idx in pending[:1]:
                    alignment_args = (
                        query,
                        sources.shingles[block[idx]],
                        shifts[block_start + idx],
                    )
                    min_stops = (min_tie_ends if may_tie[idx] else min_ends) + 1
                    for match in similar_stretches(
                        *alignment_args, *thresholds, min_stops
                    ):
                        _update_min_reach(min_ends, match.start, match.stop)
                        _update_min_reach(min_tie_ends, match.start, match.stop)
                        yield block[idx], match
                pending = pending[1:]


class SourceIndex:
    """Inverted index of excerpts in document order, with an entry per (shingle, source) pair.

    An entry's key is its shingle key plus its source index.
    """

    def __init__(
        self, origins: list[tuple[int, int]], shingles: list[np.ndarray]
    ) -> None:
        self.shingles = shingles
        self._doc_ids, self._starts = np.array(origins, np.int64).T.copy()
        sizes = [len(source_shingles) for source_shingles in shingles]
        self._kinds, codes = np.unique(np.concatenate(shingles), return_inverse=True)
        keys = codes * len(sizes) + np.arange(len(sizes)).repeat(sizes)
        order = keys.argsort()
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        first = np.minimum.reduceat(order, run_starts)
        last = np.maximum.reduceat(order, run_starts)
        self._keys = keys[first]
        self._numbers = keys[first] % len(sizes)
        offsets = lengths_to_offsets(sizes)[self._numbers]
        cumulative_distinct = lengths_to_offsets(
            np.bincount(first, minlength=len(keys))
        )
        self._places = first - offsets
        self._before = cumulative_distinct[last] - cumulative_distinct[offsets]
        self._through = cumulative_distinct[first + 1] - cumulative_distinct[offsets]

    def keys_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the key of each shingle. Unknown shingles get a key past the last entry."""
        codes = self._kinds.searchsorted(shingles)
        codes[self._kinds.take(codes, mode="clip") != shingles] = len(self._kinds)
        return codes * len(self.shingles)

    def holders(
        self, keys: np.ndarray, probes: np.ndarray, doc_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sources before ``doc_id`` containing a probe, and their minimum probe shifts."""
        entries, sizes = self._entries(
            keys[probes], 0, self._doc_ids.searchsorted(doc_id)
        )
        sentinel = np.iinfo(np.int64).max
        shifts = np.full(len(self.shingles), sentinel)
        np.minimum.at(
            shifts, self._numbers[entries], self._places[entries] - probes.repeat(sizes)
        )
        source_indices = np.flatnonzero(shifts < sentinel)
        return source_indices, shifts[source_indices]

    def rivals(self, keys: np.ndarray, doc_id: int, first: int, last: int) -> int:
        """Count the sources that could match a passage earlier than the given document range."""
        low, high = (
            self._doc_ids.searchsorted(doc_id, side) for side in ("left", "right")
        )
        entries, sizes = self._entries(keys, low, high)
        positions = self._starts[self._numbers[entries]] + self._places[entries]
        may_precede = (positions < first).any() or (
            positions[len(positions) - sizes[-1] :] < last
        ).any()
        return high if may_precede else low

    def counts(
        self, keys: np.ndarray, source_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return counts for :func:`compute_prefix_scores`, one row per source (must be sorted)."""
        entries, sizes = self._entries(keys, source_indices[0], source_indices[-1] + 1)
        # Unrequested sources in between map to an extra row, which is discarded.
        rows = np.full(len(self.shingles), len(source_indices))
        rows[source_indices] = np.arange(len(source_indices))
        cells = rows[self._numbers[entries]] * len(keys) + np.arange(len(keys)).repeat(
            sizes
        )
        before, through = np.zeros((2, (len(source_indices) + 1) * len(keys)), np.int64)
        before[cells], through[cells] = self._before[entries], self._through[entries]
        return before.reshape(-1, len(keys))[:-1], through.reshape(-1, len(keys))[:-1]

    def _entries(
        self, keys: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices for ``keys`` in a range of sources, and the count per key."""
        low = self._keys.searchsorted(keys + start)
        high = self._keys.searchsorted(keys + stop)
        return expand_runs(low, high - low), high - low


def _update_min_reach(min_ends: np.ndarray, first: int, last: int) -> None:
    """Require matches starting at or after ``first`` to end at or after ``last``, in place."""
    suffix = min_ends[max(first, 0) :]
    np.maximum(suffix, last, out=suffix)


def _assign_batches(ranges: DataFrame, batch_words: int) -> DataFrame:
    """Add a ``team`` id that splits each family into batches of about ``batch_words`` words."""
    num_batches = F.ceil(F.sum(F.size("shingles")) / batch_words).alias("teams")
    large_families = ranges.groupBy("family").agg(num_batches).where("teams > 1")
    joined = lookup_join(
        ranges, large_families, ["family"], "left", table_values=2 * ranges.count()
    )
    salt = F.pmod(F.xxhash64(*_REGION), F.coalesce("teams", F.lit(1)))
    return joined.withColumn("team", F.xxhash64("family", salt)).drop("teams")


def _find_candidate_regions(
    ranges: DataFrame, regions: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """For each batch, return the earlier regions containing one of its probes, with ``words``."""
    requests = ranges.select("team", "doc_id", F.explode("wanted").alias("holder_set"))
    max_doc_id = F.max("doc_id").alias("last_wanting")
    requests = scratch.store(requests.groupBy("holder_set", "team").agg(max_doc_id))
    postings = regions.select(
        *_REGION, "words", F.explode("offered").alias("holder_set")
    )

    def join_candidates(filter_to_pass: MaterializeFn) -> DataFrame:
        joined = many_to_many_join(
            filter_to_pass(requests, "team"), postings, ["holder_set"]
        )
        return (
            joined.where("doc_id < last_wanting")
            .select("team", *_REGION, "words")
            .distinct()
        )

    candidates = scratch.store_in_passes(
        join_candidates, scratch.passes_for(requests.count())
    )
    scratch.release(requests)
    return candidates
