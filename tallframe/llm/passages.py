"""Substring deduplication: find exact and near-duplicate passages across documents.

1. For each of several hash functions, group a text's subsequences into compact windows.
2. Match each window only to the first document containing its min-hash, so a passage that appears
   in a million documents produces a million collisions instead of all pairs.
3. Each window is an interval of passage start positions. A passage becomes a candidate where the
   colliding intervals of enough hash functions overlap.
4. Fetch and compare excerpts for the candidates only.
5. If the first documents contain only parts of a passage, search all other candidates for it
   (:mod:`~tallframe.llm.unsettled_runs`), so no exact duplicate is missed at any scale.
6. Compare words that are still not covered by a passage against all other potential sources that
   share a pair of their min-hashes (:mod:`~tallframe.llm.later_holders`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallframe.functions.scalars import bind
from tallframe.llm.alignment import PASSAGE_SCHEMA, similar_stretches
from tallframe.llm.compact_windows import (
    compact_windows,
    rehash,
    batch_shingle_hashes,
    iter_shingle_hashes,
)
from tallframe.llm.documents import deduplicate_by_id, add_optimizer_barrier
from tallframe.llm.holders import pack_columns, run_boundaries
from tallframe.llm.later_holders import AdditionalCandidateSearch
from tallframe.llm.shared_windows import (
    CHAIN_SCHEMA,
    WINDOWS_SCHEMA,
    chain_collisions,
    find_overlapping_collisions,
    find_shared_windows,
)
from tallframe.llm.texts import (
    PORTION_BYTES,
    TextBatch,
    limit_batch_bytes,
    lengths_to_offsets,
    encode_utf8,
)
from tallframe.llm.unsettled_runs import (
    PACKED_RUNS_SCHEMA,
    Excerpt,
    pack_runs,
    filter_repeated_ngrams,
    find_duplicate_passages,
    find_unmatched_runs,
)
from tallframe.operators.joins import lookup_join
from tallframe.operators.partitions import Batches
from tallframe.operators.sieve import bloom_filter_join
from tallframe.scratch import ScratchTables, MaterializeFn
from tallframe.sources.local import as_schema, tuples_to_record_batch
from tallframe.storage import store

# Comparison output contains both passages (null chunk) and unmatched runs (null stop).
_COMPARED_SCHEMA = f"{PASSAGE_SCHEMA}, {PACKED_RUNS_SCHEMA}"
_WORD = r"[^ \t-\r]+"
# Source excerpts are aligned to this grid so that many candidates can reuse the same excerpt.
_GRID_WORDS = 16
# Approximate shuffle size of one excerpt, measured in numeric rows.
_ROWS_PER_EXCERPT = 32
_RANGE = ["doc_id", "start", "stop"]
_TEXT_FACTOR = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class RepeatedPassages:
    """Finds passages in each document that are similar to one in a document with a smaller id.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Null, empty and short
    texts produce no passages, and duplicates within a single document are ignored. Rows with a
    null id are dropped, and rows with the same id are deduplicated to their maximum text.

    A passage starts and ends with a shingle from its source. Every word of an exact duplicate is
    covered by a reported passage. Near-duplicates are searched for in all earlier documents that
    share enough min-hashes, regardless of how many other documents also share them.

    Attributes:
        min_words: Minimum passage length in words.
        min_similarity: Minimum Jaccard similarity between the shingle sets of two passages.
        hash_functions: Number of min-hash functions. Two passages share each min-hash with a
            probability equal to their similarity.
        min_collisions: Number of min-hashes a candidate must share. With the defaults, this filter
            misses 0.16% of the shortest, least similar passages, and no exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hash_functions: int = 6
    min_collisions: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "a passage must hold a shingle, and a similarity lie in (0, 1]"
            )

    @property
    def _min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    def find(self, docs: DataFrame) -> DataFrame:
        """Return passages as ``PASSAGE_SCHEMA`` rows with zero-based, half-open word ranges.

        Nested passages are dropped, and among identical ranges the one with the earliest source is
        kept. Documents without passages produce no rows, so empty input returns an empty result.
        """
        limit_batch_bytes(docs.sparkSession)
        docs = deduplicate_by_id(docs)
        texts = docs.select("doc_id", encode_utf8("text").alias("text"))
        with ScratchTables(docs.sparkSession) as scratch:
            windows = scratch.store(texts.mapInArrow(self._windows, WINDOWS_SCHEMA))
            shared_windows = find_shared_windows(windows, scratch)
            scratch.release(windows)
            passages = self._in_first_holders(docs, shared_windows, scratch)
            additional_passages = self._in_later_holders(
                docs, shared_windows, passages, scratch
            )
            return store(
                _drop_nested_passages(passages.unionByName(additional_passages))
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``text`` without duplicate passages or the whitespace after them."""
        ranges = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("ranges")
        duplicate_ranges = self.find(docs).groupBy("doc_id").agg(ranges)
        docs_with_ranges = deduplicate_by_id(docs).join(
            duplicate_ranges, "doc_id", "left"
        )
        cleaned = F.when(F.isnull("ranges"), F.col("text")).otherwise(
            _remove_word_ranges("text", "ranges")
        )
        return add_optimizer_barrier(
            docs_with_ranges.select("doc_id", cleaned.alias("text"))
        )

    def _in_first_holders(
        self, docs: DataFrame, shared_windows: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Find matches in the first document containing each min-hash, plus all exact duplicates."""
        candidates = scratch.store(self._candidates(shared_windows))
        comparisons = self._compared(docs, candidates, scratch)
        run_columns = as_schema(PACKED_RUNS_SCHEMA).names
        similar_passages = comparisons.where(F.isnull("chunk")).drop(*run_columns)
        unmatched_runs = filter_repeated_ngrams(
            comparisons.where(F.isnotnull("chunk")).select(run_columns), scratch
        )
        passages = similar_passages.unionByName(
            find_duplicate_passages(unmatched_runs, self.min_words)
        )
        result = scratch.store(_drop_nested_passages(passages))
        scratch.release(candidates, comparisons, unmatched_runs)
        return result

    def _in_later_holders(
        self,
        docs: DataFrame,
        shared_windows: DataFrame,
        known_passages: DataFrame,
        scratch: ScratchTables,
    ) -> DataFrame:
        """Find passages for words outside ``known_passages``. Releases ``shared_windows``."""
        settings = self.min_words, self.shingle_words, self.min_similarity
        search = AdditionalCandidateSearch(
            *settings, self.hash_functions, self.min_collisions
        )
        regions = search.regions(shared_windows, known_passages, scratch)
        excerpts = _with_excerpts(regions, docs, regions.count())
        return search.passages(excerpts, known_passages, scratch)

    def _compared(
        self, docs: DataFrame, candidates: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Fetch and compare both excerpts of each candidate, storing ``_COMPARED_SCHEMA`` rows.

        Each excerpt is stored once. The number of copies made per pass is bounded by the number of
        excerpts, even if a cluster of near-duplicates produces far more candidates.
        """
        num_candidates = candidates.count()
        ranges = candidates.select(*_RANGE, F.lit(False).alias("is_source"))
        ranges = ranges.union(candidates.select("source.*", F.lit(True)))
        ranges = scratch.store(ranges.distinct())
        num_excerpts = ranges.count()
        excerpts = scratch.store(_with_excerpts(ranges, docs, num_excerpts))
        targets = excerpts.where("NOT is_source").drop("is_source")
        sources = excerpts.where("is_source").select(
            F.struct(*_RANGE).alias("source"), F.col("excerpt").alias("source_excerpt")
        )
        num_passes = scratch.passes_for(
            num_candidates * _ROWS_PER_EXCERPT, num_excerpts * _ROWS_PER_EXCERPT // 2
        )

        def run_pass(filter_to_pass: MaterializeFn) -> DataFrame:
            pass_candidates = filter_to_pass(candidates, "doc_id")
            rows_per_pass = num_candidates // num_passes
            pairs = pass_candidates.join(filter_to_pass(targets, "doc_id"), _RANGE)
            pairs = lookup_join(
                pairs,
                sources,
                ["source"],
                keyed_like=pass_candidates,
                frame_rows=rows_per_pass,
            )
            return pairs.mapInArrow(self._verifier(), _COMPARED_SCHEMA)

        comparisons = scratch.store_in_passes(run_pass, num_passes)
        scratch.release(ranges, excerpts)
        return comparisons

    def _windows(self, batches: Batches) -> Batches:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for group in TextBatch.of(batch["text"]).groups():
                num_docs = len(group.offsets) - 1
                yield self._windows_of(doc_ids[:num_docs], group)
                doc_ids = doc_ids[num_docs:]

    def _windows_of(self, doc_ids: np.ndarray, texts: TextBatch) -> pa.RecordBatch:
        """Build one ``WINDOWS_SCHEMA`` chunk, using its first document id as the chunk id."""
        shingles, offsets = batch_shingle_hashes(texts, self.shingle_words)
        width = self._min_shingles
        windows_by_hash = []
        min_hashes = []
        for hash_index in range(self.hash_functions):
            hashes = rehash(shingles, hash_index)
            windows_by_hash.append(compact_windows(hashes, offsets, width))
            min_hashes.append(
                hashes[
                    offsets[windows_by_hash[-1].text] + windows_by_hash[-1].centre
                ].view(np.int64)
            )

        windows = np.vstack([np.hstack(windows_by_hash), np.concatenate(min_hashes)])
        position_order = np.concatenate(
            [offsets[w.text] + w.centre for w in windows_by_hash]
        ).argsort()
        text_index, start, centre, stop, min_hash = windows[:, position_order]
        first_start = np.maximum(start, centre - width + 1)
        last_start = np.minimum(centre, stop - width)
        positions = {
            "centre": centre,
            "lead": centre - first_start,
            "starts": last_start - first_start + 1,
        }
        doc_hash_keys = min_hash + text_index * _TEXT_FACTOR
        key_order = doc_hash_keys.argsort()
        boundaries = run_boundaries(doc_hash_keys[key_order])
        centres = centre[key_order]
        for name, reducer in (("since", np.minimum), ("until", np.maximum)):
            centre_bounds = reducer.reduceat(centres, boundaries[:-1]).repeat(
                np.diff(boundaries)
            )
            positions[name] = np.empty_like(centre)
            positions[name][key_order] = abs(centre_bounds - centres)

        sizes = np.bincount(text_index, minlength=len(doc_ids))
        columns = {"min_hash": min_hash} | {
            name: values.astype(np.int32) for name, values in positions.items()
        }
        metadata = {
            "chunk": np.full(len(doc_ids), doc_ids[0]),
            "doc_id": doc_ids,
            "size": sizes,
        }
        return pa.record_batch(
            metadata | pack_columns(lengths_to_offsets(sizes), columns)
        ).filter(sizes > 0)

    def _chains(self, batches: Batches) -> Batches:
        for batch in batches:
            for start, end in pairwise(run_boundaries(batch["chunk"].to_numpy())):
                collisions = find_overlapping_collisions(
                    batch[start:end], self.min_collisions, self.hash_functions
                )
                if len(collisions["doc_id"]):
                    yield pa.record_batch(chain_collisions(collisions, self.min_words))

    def _candidates(self, shared_windows: DataFrame) -> DataFrame:
        """Return the target and source word ranges around each chain of collisions."""
        margin = self.min_words

        def align_to_grid(position: Column) -> Column:
            return F.greatest(position - position % _GRID_WORDS, F.lit(0))

        source = F.struct(
            F.col("source_doc_id").alias("doc_id"),
            align_to_grid(F.col("min_source_centre") - margin).alias("start"),
            align_to_grid(F.col("max_source_centre") + margin + _GRID_WORDS).alias(
                "stop"
            ),
        )
        chains = shared_windows.drop("min_hash").mapInArrow(self._chains, CHAIN_SCHEMA)
        return chains.select(
            "doc_id",
            F.greatest(F.col("min_centre") - margin, F.lit(0)).alias("start"),
            (F.col("max_centre") + margin).alias("stop"),
            "shift",
            "crowded_start",
            "crowded_stop",
            source.alias("source"),
        )

    def _verifier(self) -> Callable[[Batches], Batches]:
        schema = to_arrow_schema(as_schema(_COMPARED_SCHEMA))

        def verify_candidates(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                excerpt_columns = ["excerpt", "source_excerpt"]
                shingles = (
                    iter_shingle_hashes(batch[name], self.shingle_words)
                    for name in excerpt_columns
                )
                pairs = batch.drop_columns(excerpt_columns).to_pylist()
                passages, runs = zip(*map(self._compare, pairs, *shingles))
                rows = [(*row, None, None, None) for row in chain(*passages)]
                yield tuples_to_record_batch(rows, schema)
                packed_runs = pack_runs(np.concatenate(runs))
                nulls = pa.nulls(len(packed_runs["chunk"]))
                yield pa.record_batch(
                    [packed_runs.get(name, nulls) for name in schema.names], schema
                )

        return verify_candidates

    def _compare(
        self, pair: dict, shingles: np.ndarray, source_shingles: np.ndarray
    ) -> tuple[list[tuple], np.ndarray]:
        """Return a candidate's passages and unmatched runs, ignoring same-document matches."""
        shingle_words = self.shingle_words
        width = self._min_shingles
        source_id = pair["source"]["doc_id"]
        source_origin = pair["source"]["start"]
        eligible_shingles = (
            source_shingles[:0] if source_id == pair["doc_id"] else source_shingles
        )
        target = Excerpt(pair["doc_id"], pair["start"], shingles)
        source = Excerpt(source_id, source_origin, eligible_shingles)

        alignment_args = (
            target.shingles,
            source.shingles,
            pair["shift"] + target.origin - source.origin,
        )
        matches = list(similar_stretches(*alignment_args, width, self.min_similarity))
        passages = [
            match.as_passage(target[:2], source[:2], shingle_words) for match in matches
        ]
        full_collision_range = range(pair["crowded_start"], pair["crowded_stop"])
        return passages, find_unmatched_runs(
            target, source, matches, full_collision_range, width
        )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical ranges, keep the earliest source."""
    sort_keys = "start", F.desc("stop"), "source_doc_id", "source_start", "source_stop"
    doc_window = Window.partitionBy("doc_id").orderBy(*sort_keys)
    max_previous_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = passages.withColumn(
        "covered", F.coalesce(max_previous_stop, F.lit(0))
    )
    return with_coverage.where("stop > covered").drop("covered")


def _with_excerpts(ranges: DataFrame, docs: DataFrame, count: int) -> DataFrame:
    """Add an ``excerpt`` column containing the words from ``start`` to ``stop``.

    ``count`` is an upper bound on the number of rows in ``ranges``. Each text is split only once.
    """
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("ranges")
    )
    matched_docs = bloom_filter_join(
        docs, ranges_by_doc, ["doc_id"], "inner", count, 2 * count * len(ranges.columns)
    )
    schema = ranges.withColumn("excerpt", F.lit(None).cast("binary")).schema

    def extract_excerpts(batches: Batches) -> Batches:
        excerpts, buffered_bytes = [], 0
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["ranges"].flatten())
            starts, stops = (
                rows[name].to_numpy().tolist() for name in ("start", "stop")
            )
            offsets = lengths_to_offsets(
                batch["ranges"].value_lengths().to_numpy()
            ).tolist()
            for text, (row_start, row_end) in zip(
                batch["text"].to_numpy(False), pairwise(offsets)
            ):
                words = text.split(None, max(stops[row_start:row_end]))
                for start, stop in zip(
                    starts[row_start:row_end], stops[row_start:row_end]
                ):
                    excerpts.append(b" ".join(words[start:stop]))
                    buffered_bytes += len(excerpts[-1])
                    if buffered_bytes >= PORTION_BYTES or len(excerpts) == len(rows):
                        yield rows[: len(excerpts)].append_column(
                            "excerpt", pa.array(excerpts)
                        )
                        rows, excerpts, buffered_bytes = rows[len(excerpts) :], [], 0

    return matched_docs.select("ranges", encode_utf8("text").alias("text")).mapInArrow(
        extract_excerpts, schema
    )


def _join_word_range(words: Column, start: Column, stop: Column) -> Column:
    length = F.greatest(stop - start, F.lit(0))
    return F.array_join(F.slice(words, (start + 1).cast("int"), length.cast("int")), "")


def _remove_word_ranges(text_col: str, ranges_col: str) -> Column:
    """Remove word ranges from a text. The ranges must be sorted ascending and may overlap."""

    def remove_ranges(words: Column) -> Column:
        def append_words(acc: Column, stop: Column) -> Column:
            return F.concat(acc["kept"], _join_word_range(words, acc["stop"], stop))

        def skip_passage(acc: Column, passage: Column) -> Column:
            stop = F.greatest(acc["stop"], passage["stop"])
            return F.struct(
                append_words(acc, passage["start"]).alias("kept"), stop.alias("stop")
            )

        leading_whitespace = F.regexp_extract(text_col, r"^[ \t-\r]*", 0)
        initial = F.struct(
            leading_whitespace.alias("kept"), F.lit(0).cast("long").alias("stop")
        )
        return F.aggregate(
            ranges_col,
            initial,
            skip_passage,
            lambda acc: append_words(acc, F.size(words)),
        )

    return bind(
        F.regexp_extract_all(text_col, F.lit(_WORD + r"[ \t-\r]*"), 0), remove_ranges
    )
