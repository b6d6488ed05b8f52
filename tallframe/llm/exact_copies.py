"""Exact deduplication using composable polynomial fingerprints, verified byte for byte.

A text's fingerprint is its base-256 polynomial hash modulo a prime. A chunk at byte offset *n*
contributes its own fingerprint times ``256**n``, so the chunks of a huge document can be hashed
in separate tasks and summed. Texts with equal fingerprints are then compared chunk by chunk, so
hash collisions cannot affect the result, and no task has to hold a whole duplicate group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName
from tallframe.llm.documents import ROW_KEY, ROW_VALUES, filter_kept_rows, row_key
from tallframe.llm.texts import TextBatch, limit_batch_bytes, map_texts, encode_utf8
from tallframe.operators.joins import lookup_join
from tallframe.operators.sieve import bloom_filter_join
from tallframe.storage import store

# A safe prime below 2**62: the powers of 256 do not repeat within any text.
_MODULUS = 4_611_686_018_427_377_339
_FINGERPRINT = ["size", "fingerprint"]
_CHUNK = [*_FINGERPRINT, "offset"]


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates identical texts, keeping the row with the largest ``doc_id`` in each group.

    Null text is treated as empty, and a null id sorts lowest. Rows that share an id are evaluated
    independently by their text. Rows with the same id and text are marked identically and all
    count towards the group size; :meth:`drop` keeps one of them. Empty input gives empty output.

    Attributes:
        ignore_case: Whether to ignore the case of ASCII letters. Other characters are unchanged.
        chunk_bytes: Size of the chunks that are hashed and compared.
        modulus: Hash modulus. Affects only the collision rate, not the deduplication result.
    """

    ignore_case: bool = False
    chunk_bytes: int = 65_536
    modulus: int = _MODULUS

    def normalized(self, text: ColumnOrName) -> Column:
        """Return the normalized UTF-8 bytes used to compare texts."""
        return (
            map_texts(encode_utf8(text), _lower_ascii, "binary")
            if self.ignore_case
            else encode_utf8(text)
        )

    def mark(self, docs: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carry`` for each row.

        ``carry`` lists small pass-through columns, computed in the same pass as the fingerprint.
        """
        id_cols = F.col(ROW_KEY)["doc_id"].alias("doc_id"), F.col("keeper")[
            "doc_id"
        ].alias("keep_id")
        carry_cols = ["carried.*"] if carry else []
        return self._decide(docs, carry).select(
            *id_cols, "group_size", "kept", *carry_cols
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the deduplicated rows with all their columns."""
        return filter_kept_rows(docs, self._decide(docs))

    def fingerprints(self, docs: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
        """Return each row's key with the ``size`` and ``fingerprint`` of its normalized text."""
        carry_cols = [F.struct(*carry).alias("carried")] if carry else []
        data = encode_utf8("text")
        size = F.length(data)
        # Store the text of multi-chunk documents only, so the input is read just once.
        first_pass = store(
            docs.select(
                row_key(),
                size.alias("size"),
                self._term(F.when(size <= self.chunk_bytes, data), F.lit(0)).alias(
                    "whole"
                ),
                F.when(size > self.chunk_bytes, data).alias("data"),
                *carry_cols,
            )
        )
        is_long = F.col("size") > self.chunk_bytes
        chunks = self._chunks(first_pass.filter(is_long), ROW_KEY).hint(
            "rebalance", ROW_KEY, "offset"
        )
        terms = chunks.select(
            ROW_KEY, "offset", self._term("chunk", "offset").alias("term")
        ).distinct()
        term_sum = F.sum(F.col("term").cast("decimal(28)")) % self.modulus
        long_hashes = terms.groupBy(ROW_KEY).agg(
            term_sum.cast("long").alias("fingerprint")
        )
        long_docs = store(
            first_pass.filter(is_long).drop("data", "whole").join(long_hashes, ROW_KEY)
        )
        short_docs = (
            first_pass.filter(~is_long)
            .drop("data")
            .withColumnRenamed("whole", "fingerprint")
        )
        return short_docs.unionByName(long_docs)

    def _term(self, chunk: ColumnOrName, offset: ColumnOrName) -> Column:
        """Return the fingerprint contribution of the chunk at byte ``offset``."""
        modulus = self.modulus
        normalize = bytes.lower if self.ignore_case else bytes

        @F.arrow_udf("long")
        def shifted_hash(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
            normalized_chunks = map(normalize, chunks.fill_null(b"").to_pylist())
            hashes = (
                int.from_bytes(data, "little") % modulus for data in normalized_chunks
            )
            shifts = (
                pow(256, byte_offset, modulus) for byte_offset in offsets.to_pylist()
            )
            return pa.array(
                [h * shift % modulus for h, shift in zip(hashes, shifts)], pa.int64()
            )

        return shifted_hash(chunk, offset)

    def _chunks(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        last_byte = F.greatest(F.length("data") - 1, F.lit(0))
        offsets = F.sequence(F.lit(0), last_byte, F.lit(self.chunk_bytes))
        chunk = F.substring("data", F.col("offset") + 1, self.chunk_bytes).alias(
            "chunk"
        )
        return df.withColumn("offset", F.explode(offsets)).select(
            *keep_cols, "offset", chunk
        )

    def _decide(self, docs: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
        limit_batch_bytes(docs.sparkSession)
        fingerprints = self.fingerprints(docs, carry)
        grouped, candidate_count = _with_duplicate_groups(fingerprints, _FINGERPRINT)
        candidates = (
            grouped.filter(F.col("group_size") > 1)
            .select(ROW_KEY, *_FINGERPRINT)
            .distinct()
        )
        size_hints = candidate_count, candidate_count * (ROW_VALUES + len(_FINGERPRINT))
        texts = bloom_filter_join(
            docs.select(row_key(), "text"), candidates, [ROW_KEY], "inner", *size_hints
        )
        chunks = self._chunks(
            texts.withColumn("data", self.normalized("text")), ROW_KEY, *_FINGERPRINT
        )

        # Identical chunks are deduplicated map-side, so each task shuffles at most one copy.
        variant_counts = (
            chunks.select(*_CHUNK, "chunk").distinct().groupBy(*_CHUNK).count()
        )
        collisions = store(variant_counts.filter(F.col("count") > 1))
        if collisions.isEmpty():
            return grouped
        variants = _assign_variants(store(chunks.join(collisions, _CHUNK, "left_semi")))
        with_variants = fingerprints.join(variants, ROW_KEY, "left").fillna(
            "", "variant"
        )
        return _with_duplicate_groups(store(with_variants), [*_FINGERPRINT, "variant"])[
            0
        ]


def _lower_ascii(texts: TextBatch) -> pa.Array:
    return (
        texts._replace(data=texts.data.tobytes().lower()).to_arrow().cast(pa.binary())
    )


def _with_duplicate_groups(df: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Add ``keeper``, ``group_size`` and ``kept``, and count the rows in duplicate groups."""
    groups = df.groupBy(*keys).agg(
        F.max(ROW_KEY).alias("keeper"), F.count("*").alias("group_size")
    )
    groups = store(groups.filter(F.col("group_size") > 1))
    group_count, member_count = groups.agg(F.count("*"), F.sum("group_size")).first()
    joined = lookup_join(
        df, groups, keys, "left", group_count * (ROW_VALUES + len(keys))
    )
    grouped = joined.withColumn("keeper", F.coalesce("keeper", ROW_KEY)).fillna(
        1, "group_size"
    )
    return (
        grouped.withColumn("kept", F.col("keeper") == F.col(ROW_KEY)),
        member_count or 0,
    )


def _assign_variants(conflicting_chunks: DataFrame) -> DataFrame:
    """Assign a ``variant`` that two rows share if and only if all their conflicting chunks match.

    Each distinct value of a chunk is identified by the smallest row key that has it.
    """
    content_keys = [*_CHUNK, "chunk"]
    # Materialize first: AQE can split a skewed join against a table, but not an aggregation.
    representatives = store(
        conflicting_chunks.groupBy(*content_keys).agg(F.min(ROW_KEY).alias("witness"))
    )
    labeled_chunks = conflicting_chunks.join(representatives, content_keys)
    signature = F.sort_array(F.collect_set(F.struct("offset", "witness")))
    return labeled_chunks.groupBy(ROW_KEY).agg(F.to_json(signature).alias("variant"))
