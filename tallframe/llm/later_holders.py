"""Find near-duplicate passages whose source is not the first document with their min-hashes.

A *holder* of a key or shingle is a document that contains it.

1. Overlapping windows are keyed by their pair of min-hashes. A key is unresolved if a holder other
   than the first has words at that position that no passage covers yet.
2. The excerpts of all holders of unresolved keys are deduplicated and indexed by shingle.
3. A passage shares its first and last shingles, and most in between, with its source, so only a
   range made mostly of previously seen shingles can match. Its rarest shingles are chosen as
   probes until the rest could not form a passage, and the range is compared with every earlier
   document that contains a probe (:mod:`~tallframe.llm.families`).

Step 3 has no false negatives, but avoids comparing all documents that only share a common line.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallframe.llm.alignment import max_stops_by_overlap
from tallframe.llm.compact_windows import find_previous_occurrences, iter_shingle_hashes
from tallframe.llm.families import REGION_SCHEMA, FamilyComparison
from tallframe.llm.holders import (
    NO_HOLDER,
    Columns,
    Rows,
    SharedKeyTotals,
    cluster_by_chunk,
    map_chunks_with_shared_keys,
)
from tallframe.llm.shared_windows import (
    ROW_SPAN,
    sort_windows_by_first_start,
    find_overlapping_windows,
)
from tallframe.llm.texts import lengths_to_offsets
from tallframe.scratch import ScratchTables
from tallframe.sources.local import as_schema, tuples_to_record_batch

_CONTEXT_RANGE_SCHEMA = "chunk long, doc_id long, start long, stop long"
_KNOWN_PASSAGE_FIELDS = (
    "start",
    "stop",
    "source_doc_id",
    "source_start",
    "source_stop",
)
_PAIR_FACTOR = 0x5851F42D4C957F2D


@dataclass(frozen=True)
class AdditionalCandidateSearch:
    """Finds additional candidate passages using the settings of a passage search."""

    min_words: int
    shingle_words: int
    min_similarity: float
    hash_functions: int
    min_collisions: int

    @property
    def _min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    def regions(
        self, windows: DataFrame, passages: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Return disjoint word ranges around all unresolved keys. Releases ``windows``."""
        columns = "chunk", "doc_id", "size", "min_hash", "centre", "lead", "starts"
        joined_df = scratch.store(
            _with_known_passages(windows.select(*columns), passages)
        )
        scratch.release(windows)
        map_args = self._tally_keys, self._around, _CONTEXT_RANGE_SCHEMA
        regions = map_chunks_with_shared_keys(
            joined_df, F.col("size") * self.hash_functions, *map_args, scratch
        )
        scratch.release(joined_df)
        return regions

    def passages(
        self, excerpts: DataFrame, known_passages: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Find passages in the regions' ``excerpts`` that may add to ``known_passages``."""
        excerpts = scratch.store(excerpts.withColumn("digest", F.xxhash64("excerpt")))
        first_docs = excerpts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        deduped_df = excerpts.join(first_docs, ["digest", "doc_id"], "left_semi")
        deduped_df = scratch.store(_with_known_passages(deduped_df, known_passages))
        scratch.release(excerpts)

        select_probes = partial(self._probed, to_arrow_schema(as_schema(REGION_SCHEMA)))
        map_args = (self._tally_shingles, select_probes, REGION_SCHEMA)
        sum_columns = ("holders", "holder_set")
        regions = map_chunks_with_shared_keys(
            deduped_df, F.expr("stop - start"), *map_args, scratch, sum_columns
        )
        comparison = FamilyComparison(
            self._min_shingles, self.shingle_words, self.min_similarity
        )
        candidates = comparison.passages(regions, deduped_df, scratch)
        scratch.release(deduped_df, regions)
        return candidates

    def _keys(self, windows: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, later window index and last common start of each overlapping pair."""
        later, earlier = find_overlapping_windows(windows)
        is_same_hash = windows["min_hash"][later] == windows["min_hash"][earlier]
        pair_indices = np.flatnonzero(
            ~is_same_hash if self.min_collisions > 1 else is_same_hash
        )
        later, earlier = later[pair_indices], earlier[pair_indices]
        hashes, last_starts = (
            [windows[name][later], windows[name][earlier]]
            for name in ("min_hash", "last")
        )
        return (
            np.minimum(*hashes) * _PAIR_FACTOR + np.maximum(*hashes),
            later,
            np.minimum(*last_starts),
        )

    def _tally_keys(self, rows: Rows) -> Columns:
        """Emit pair keys to aggregate, setting ``last_holder`` only where words are uncovered."""
        windows = sort_windows_by_first_start(rows)
        known_passages = rows["known"]
        starts, stops, *_ = (
            pc.list_flatten(known_passages, True)
            .to_numpy()
            .reshape(-1, len(_KNOWN_PASSAGE_FIELDS))
            .T
        )
        passage_counts = pc.list_value_length(known_passages).fill_null(0).to_numpy()
        passage_bases = np.arange(len(rows)).repeat(passage_counts) * ROW_SPAN
        window_bases = windows["row"] * ROW_SPAN
        max_stops = np.maximum.accumulate(np.append(0, passage_bases + stops))
        num_started = (passage_bases + starts).searchsorted(
            window_bases + windows["first"], "right"
        )

        keys, later, last_starts = self._keys(windows)
        doc_id = windows["doc_id"][later]
        covered_until = (max_stops[num_started] - window_bases)[later]
        uncovered_doc_id = np.where(
            last_starts + self.min_words > covered_until, doc_id, NO_HOLDER
        )
        return {"key": keys, "first_holder": doc_id, "last_holder": uncovered_doc_id}

    def _around(self, rows: pa.Table, unresolved_keys: SharedKeyTotals) -> pa.Table:
        windows = sort_windows_by_first_start(rows)
        keys, later, last_starts = self._keys(windows)
        (matched, _), stops = unresolved_keys.of(keys), np.zeros_like(windows["last"])
        np.maximum.at(stops, later[matched], last_starts[matched] + 2 * self.min_words)
        window_bases = windows["row"][stops > 0] * ROW_SPAN
        starts = window_bases + np.maximum(
            windows["first"][stops > 0] - self.min_words, 0
        )
        max_stops = np.maximum.accumulate(window_bases + stops[stops > 0])
        has_gap = starts[1:] > max_stops[:-1]
        row, start = np.divmod(starts[np.append(True, has_gap)], ROW_SPAN)
        bounds = {
            "start": start,
            "stop": max_stops[np.append(has_gap, True)] % ROW_SPAN,
        }
        return pa.table(
            {name: rows[name].take(row) for name in ("chunk", "doc_id")} | bounds
        )

    def _tally_shingles(self, regions: Rows) -> Columns:
        """Emit each region's distinct shingles. Summed digests identify a shingle's holder set."""
        sorted_hashes = [
            np.sort(s)
            for s in iter_shingle_hashes(regions["excerpt"], self.shingle_words)
        ]
        row = np.arange(len(regions)).repeat([*map(len, sorted_hashes)])
        keys = np.hstack(sorted_hashes)
        is_new = np.ones(len(keys), bool)
        is_new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
        doc_id, digest = (
            regions[name].to_numpy()[row[is_new]] for name in ("doc_id", "digest")
        )
        sum_columns = {"holders": np.ones_like(doc_id), "holder_set": digest}
        return {
            "key": keys[is_new],
            "first_holder": doc_id,
            "last_holder": doc_id,
        } | sum_columns

    def _probed(
        self, schema: pa.Schema, regions: pa.Table, shared_shingles: SharedKeyTotals
    ) -> pa.Table:
        """Build ``REGION_SCHEMA`` rows. Any source of a new passage has a probe from its range."""
        region_hashes = list(
            iter_shingle_hashes(regions["excerpt"], self.shingle_words)
        )
        shingles = np.concatenate(region_hashes).view(np.int64)
        offsets = lengths_to_offsets([*map(len, region_hashes)])
        positions, totals = shared_shingles.of(shingles)
        shingle_stats = np.zeros((4, len(shingles)), np.int64)
        rows = []
        for values, name in zip(
            shingle_stats, ("holders", "first_holder", "holder_set", "last_holder")
        ):
            values[positions] = totals[name]
        region_records = regions.select(["doc_id", "start", "known"]).to_pylist()
        for region, (start, stop) in zip(region_records, pairwise(offsets.tolist())):
            doc_counts, first_doc_ids, doc_set_ids, last_doc_ids = shingle_stats[
                :, start:stop
            ]
            source_set_ids = np.unique(
                doc_set_ids[(doc_counts > 0) & (last_doc_ids > region["doc_id"])]
            )
            seen_doc_counts = doc_counts * (first_doc_ids < region["doc_id"])
            ranges = self._ranges_of(
                region,
                shingles[start:stop],
                seen_doc_counts,
                first_doc_ids,
                doc_set_ids,
            )
            rows.append(
                (
                    region["doc_id"],
                    region["start"],
                    stop - start,
                    source_set_ids,
                    list(ranges),
                )
            )
        return pa.Table.from_batches([tuples_to_record_batch(rows, schema)])

    def _ranges_of(
        self,
        region: dict,
        shingles: np.ndarray,
        doc_counts: np.ndarray,
        first_doc_ids: np.ndarray,
        doc_set_ids: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield candidate ranges. ``doc_counts`` is 0 for shingles in no earlier document."""
        shingle_size = self.shingle_words
        offset = region["start"]
        known_passages = region["known"] or []
        is_uncovered = np.ones(len(shingles) + shingle_size - 1, bool)
        for start, stop, *_ in known_passages:
            is_uncovered[max(start - offset, 0) : max(stop - offset, 0)] = False
        seen = doc_counts.nonzero()[0]
        if (
            not len(seen)
            or seen[-1] + 1 - seen[0] < self._min_shingles
            or not is_uncovered.any()
        ):
            return

        previous = find_previous_occurrences(shingles)
        is_probe = np.zeros(len(shingles), bool)
        usable = doc_counts > 0
        remaining = is_candidate = self._possible(usable, previous, is_uncovered)
        while remaining.any():
            is_rare = usable & (doc_counts < 2 * doc_counts[remaining & usable].min())
            is_probe |= remaining & is_rare
            usable &= ~is_rare
            remaining = self._possible(usable, previous, is_uncovered)

        for start, stop in zip(*_find_true_runs(is_candidate)):
            range_shingles = shingles[start:stop]
            probes = np.flatnonzero(is_probe[start:stop])
            probes = probes[np.unique(range_shingles[probes], return_index=True)[1]]
            earlier_doc_ids = first_doc_ids[start:stop][doc_counts[start:stop] > 0]
            families, votes = np.unique(earlier_doc_ids, return_counts=True)
            overlapping = [
                p
                for p in known_passages
                if p[0] < offset + stop and p[1] > offset + start
            ]
            family = families[votes.argmax()]
            probe_set_ids = np.unique(doc_set_ids[start + probes])
            yield region[
                "doc_id"
            ], offset + start, family, range_shingles, probes, probe_set_ids, overlapping

    def _possible(
        self, usable: np.ndarray, previous: np.ndarray, is_uncovered: np.ndarray
    ) -> np.ndarray:
        """Mark where a passage with an uncovered word could match the ``usable`` shingles."""
        is_candidate, (starts, stops) = np.zeros(len(usable), bool), _find_true_runs(
            usable
        )
        max_stops = max_stops_by_overlap(previous < 0, usable, self.min_similarity)[
            starts
        ]
        uncovered_words = np.append(is_uncovered.nonzero()[0], len(is_uncovered))
        covering_stops = (
            uncovered_words[uncovered_words.searchsorted(starts)]
            + 2
            - self.shingle_words
        )
        min_stops = np.maximum(starts + self._min_shingles, covering_stops)
        run_stops, marked_until = stops.tolist(), 0
        for start, low, high in (
            np.array([starts, min_stops, max_stops]).T[min_stops <= max_stops].tolist()
        ):
            ends = stops[
                bisect_left(run_stops, max(low, marked_until + 1)) : bisect_right(
                    run_stops, high
                )
            ]
            if not len(ends):
                continue
            is_first = previous[start:high] < start
            last_indices = ends - start - 1
            containment = (is_first & usable[start:high]).cumsum()[
                last_indices
            ] / is_first.cumsum()[last_indices]
            marked_until = ends[containment >= self.min_similarity].max(
                initial=marked_until
            )
            is_candidate[start:marked_until] = True
        return is_candidate


def _with_known_passages(df: DataFrame, passages: DataFrame) -> DataFrame:
    """Add each document's sorted passages as ``known``, then recluster the rows by chunk."""
    known_passages = F.sort_array(
        F.collect_list(F.array(*_KNOWN_PASSAGE_FIELDS))
    ).alias("known")
    return cluster_by_chunk(
        df.join(passages.groupBy("doc_id").agg(known_passages), "doc_id", "left")
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[::2], boundaries[1::2]
