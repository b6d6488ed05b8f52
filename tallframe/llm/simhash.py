"""Near-duplicate detection with SimHash, using the anchors of a covering code as join keys.

Each fingerprint's home anchor is the codeword within the covering radius. Any fingerprint within
the distance threshold of it lies within radius plus threshold of that anchor. Replicating each
fingerprint to all anchors in that range and joining against home anchors therefore finds every
matching pair (Afrati et al., "Fuzzy Joins Using MapReduce", 2012). Exact duplicates share a
fingerprint and are deduplicated before the join.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallframe.functions.scalars import ColumnOrName, constant_array
from tallframe.limits import Limits
from tallframe.llm.components import connected_components
from tallframe.llm.documents import ROW_KEY, ROW_VALUES, filter_kept_rows, row_key
from tallframe.llm.texts import TextBatch, map_texts, encode_utf8, iter_word_lists
from tallframe.operators.joins import lookup_join
from tallframe.storage import store

# The number of anchors per fingerprint grows about sixfold with each bit of distance.
MAX_DISTANCE = 4
# Above this many fingerprints per anchor, comparisons cost more than the longer code's replication.
_MAX_MEAN_BUCKET_SIZE = 256


@dataclass(frozen=True)
class HammingCode:
    """A perfect code with covering radius 1, on words of ``2**checks - 1`` bits.

    A word's syndrome is the XOR of the 1-based positions of its set bits. It is 0 for a codeword,
    and otherwise gives the position of the bit to flip to reach the nearest codeword.
    """

    checks: int

    @classmethod
    def for_count(cls, num_fingerprints: int) -> HammingCode:
        """Choose the 31-bit code, or the 63-bit code if the buckets would be too large.

        A bucket of the 63-bit code holds at most 128 fingerprints.
        """
        return cls(5 if num_fingerprints <= _MAX_MEAN_BUCKET_SIZE * 2**26 else 6)

    @property
    def length(self) -> int:
        """The word length in bits."""
        return 2**self.checks - 1

    def word(self, fingerprint: Column) -> Column:
        """XOR-fold a 64-bit fingerprint into a word. This never increases Hamming distance."""
        shifted = (
            F.shiftrightunsigned(fingerprint, n) for n in range(0, 64, self.length)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, word: Column) -> Column:
        """Compute the syndrome of a word."""
        positions = range(1, self.length + 1)
        masks = (
            sum(1 << p - 1 for p in positions if p >> bit & 1)
            for bit in range(self.checks)
        )
        return sum(
            F.bit_count(word.bitwiseAND(mask)) % 2 * 2**n
            for n, mask in enumerate(masks)
        )

    def ways(self, radius: int) -> list[list[int]]:
        """Return, per syndrome, all XOR masks of at most ``radius`` bits that yield a codeword.

        The mask for the nearest codeword comes first.
        """
        masks: list[list[int]] = [[] for _ in range(2**self.checks)]
        for weight in range(radius + 1):
            for positions in combinations(range(1, self.length + 1), weight):
                masks[reduce(operator.xor, positions, 0)].append(
                    sum(1 << p - 1 for p in positions)
                )
        return masks


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode | None = None
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits, once.

    ``code`` only affects performance. By default it is chosen from the number of fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must lie between 0 and {MAX_DISTANCE}, not {max_distance}"
        )
    count = fingerprints.count()
    code = code or HammingCode.for_count(count)
    masks = code.ways(1 + max_distance)
    num_partitions = Limits.of(fingerprints.sparkSession).tasks_for(
        count * len(masks[1])
    )

    word, syndrome = F.col("word"), F.col("syndrome")
    correction_mask = constant_array([candidates[0] for candidates in masks], "long")[
        syndrome
    ]
    bucketed = (
        fingerprints.repartition(num_partitions, "fingerprint")
        .select("fingerprint", code.word(F.col("fingerprint")).alias("word"))
        .withColumn("syndrome", code.syndrome(word))
        .withColumn("home", word.bitwiseXOR(correction_mask))
    )
    exploded = bucketed.withColumn(
        "way", F.explode(constant_array(masks, "array<long>")[syndrome])
    )
    exploded = exploded.withColumn("anchor", word.bitwiseXOR(F.col("way")))
    # A pair would match at both home anchors. Filter out the second match before the shuffle.
    probe_df = exploded.filter("anchor <= home").selectExpr(
        "anchor", "fingerprint AS visitor"
    )
    build_df = bucketed.selectExpr("home AS anchor", "fingerprint AS resident")

    build_fp = F.col("resident")
    probe_fp = F.col("visitor")
    is_match = F.bit_count(build_fp.bitwiseXOR(probe_fp)) <= max_distance
    same_bucket = F.bit_count(code.word(probe_fp).bitwiseXOR(F.col("anchor"))) <= 1
    pairs = probe_df.join(build_df.hint("shuffle_hash"), "anchor")
    return pairs.filter(is_match & (~same_bucket | (build_fp < probe_fp))).select(
        build_fp, probe_fp
    )


@dataclass(frozen=True)
class SimHash:
    """Clusters documents into connected components of near-duplicate fingerprints.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts without words get fingerprint 0,
    which matches like any other. Every row is labelled, including duplicate rows and rows with a
    null or non-unique id. A component id is null only if all ids in the component are null. Empty
    input produces empty output.

    Attributes:
        max_distance: The maximum Hamming distance between matching fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return a long with the bits set in more than half of the shingles' XXH64 hashes."""

        def fingerprint_batch(texts: TextBatch) -> pa.Array:
            return pa.array(
                map(self._fingerprint, texts.to_arrow().to_pylist()), pa.int64()
            )

        return map_texts(encode_utf8(text), fingerprint_batch, "long")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` (smallest member id) per row."""
        columns = (
            f"{ROW_KEY}.doc_id",
            "fingerprint",
            f"first.{ROW_KEY}.doc_id AS component_id",
        )
        return self._decide(docs).selectExpr(*columns)

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the one row with the smallest id per component, keeping all columns."""
        is_canonical = F.col(ROW_KEY) == F.col("first")[ROW_KEY]
        return filter_kept_rows(
            docs, self._decide(docs).withColumn("kept", is_canonical)
        )

    def _decide(self, docs: DataFrame) -> DataFrame:
        hashed = store(
            docs.select(row_key(), self.fingerprint("text").alias("fingerprint"))
        )
        sort_key = F.struct(
            F.isnull(F.col(ROW_KEY)["doc_id"]).alias("unnamed"), ROW_KEY
        )
        agg_exprs = F.min(sort_key).alias("first"), F.count("*").alias("n")
        nodes = store(hashed.groupBy("fingerprint").agg(*agg_exprs))
        roots = connected_components(
            find_near_duplicate_pairs(nodes, self.max_distance)
        )

        # Most rows are singletons, so the lookup table only covers multi-row components.
        members = roots.union(roots.select("root", "root").distinct()).toDF(
            "fingerprint", "root"
        )
        duplicates = nodes.join(members, "fingerprint", "left").filter(
            "n > 1 OR root IS NOT NULL"
        )
        duplicates = store(
            duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        num_values = duplicates.count() * (ROW_VALUES + 2)
        min_keys = duplicates.groupBy("root").agg(F.min("first").alias("first"))
        lookup = lookup_join(
            duplicates.drop("first", "n"), min_keys, ["root"], "inner", num_values
        )
        labelled = lookup_join(
            hashed, lookup.drop("root"), ["fingerprint"], "left", num_values
        )
        return labelled.withColumn("first", F.coalesce("first", sort_key))

    def _fingerprint(self, text: bytes) -> int:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for shingles in self._shingles(text):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), ">u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
            )
            num_shingles += len(hashes)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles), "big", signed=True
        )

    def _shingles(self, text: bytes) -> Iterator[Iterable[bytes]]:
        """Yield the shingles of a text, one segment at a time."""
        size, words, total = self.shingle_words, [], 0
        for segment in iter_word_lists(text):
            words, total = words[
                max(0, len(words) - size + 1) :
            ] + segment, total + len(segment)
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        if 0 < total < size:
            yield [b" ".join(words)]
