"""Latent Dirichlet allocation by expectation-maximization (Asuncion et al., 2009).

Documents are rows with a unique integer key and sparse term counts in ``indices`` and
``entries``. Each iteration re-estimates a document's topic mixture from the current topics, so the
only state between iterations is the term-topic matrix, and documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData
from tallframe.functions.scalars import constant_array
from tallframe.functions.vectors import nonzero_indices, nonzero_values
from tallframe.linalg.arrays import keyed_uniform_vectors, sum_runs
from tallframe.linalg.blocks import RowBlocks
from tallframe.linalg.keyed import KeyedVectors
from tallframe.linalg.packing import Block, to_matrix_rows
from tallframe.models.base import Model
from tallframe.operators.ordering import with_row_index
from tallframe.storage import VersionedDirectory, new_storage_path, materialize

_TOLERANCE = 1e-3


class _EStep(NamedTuple):
    """The E-step for one block. Intermediate arrays have one row per topic."""

    mixture_prior: float
    term_prior: float
    smoothed_topic_totals: np.ndarray
    tolerance: float

    def _shares(self, block: Block, counts: np.ndarray) -> np.ndarray:
        """Return each entry's expected count per topic."""
        topics = ((counts + self.term_prior) / self.smoothed_topic_totals).T
        likelihoods = topics.take(block.places, axis=1)
        doc_counts = self._settled_tokens(likelihoods, block.values, block.lengths)
        return self._divided(doc_counts, likelihoods, block.values, block.lengths)

    def _divided(
        self,
        doc_counts: np.ndarray,
        likelihoods: np.ndarray,
        values: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        expected_counts = np.repeat(doc_counts + self.mixture_prior, lengths, axis=1)
        expected_counts *= likelihoods
        expected_counts *= values / expected_counts.sum(axis=0)
        return expected_counts

    def _settled_tokens(
        self, likelihoods: np.ndarray, values: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Iterate each document's topic counts to convergence, independently of other documents."""
        doc_counts = np.zeros((len(likelihoods), len(lengths)))
        active = np.arange(len(lengths))
        while len(active):
            previous = doc_counts[:, active]
            updated = sum_runs(
                self._divided(previous, likelihoods, values, lengths), lengths
            )
            doc_counts[:, active] = updated
            unconverged = np.abs(updated - previous).max(
                axis=0
            ) > self.tolerance * updated.sum(axis=0)
            if not unconverged.all():
                entries = np.flatnonzero(np.repeat(unconverged, lengths))
                likelihoods = likelihoods.take(entries, axis=1)
                values = values[entries]
                active = active[unconverged]
                lengths = lengths[unconverged]
        return doc_counts

    def term_counts(self, block: Block, counts: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [block.sum_columns(topic) for topic in self._shares(block, counts)]
        )

    def mixtures(self, block: Block, counts: np.ndarray) -> np.ndarray:
        doc_counts = block.sum_rows(self._shares(block, counts))
        return (doc_counts / doc_counts.sum(axis=0)).T


def to_sparse_documents(df: DataFrame) -> DataFrame:
    """Convert the dense count vectors in ``features`` to sparse form and materialize the result."""
    sparse_columns = {
        "indices": nonzero_indices("features"),
        "entries": nonzero_values("features"),
    }
    return materialize(df.withColumns(sparse_columns).drop("features"))


def _build_document_blocks(documents: DataFrame, key: str) -> RowBlocks:
    return RowBlocks(to_matrix_rows(documents, key).filter(F.array_max("values") > 0))


@dataclass(frozen=True)
class TopicModel(Model):
    """A fitted LDA model. Each term's expected ``counts`` per topic sum to the term's total."""

    counts: KeyedVectors
    document_concentration: float
    topic_concentration: float
    tolerance: float = _TOLERANCE

    def transform(self, df: DataFrame, key: str = "line_id") -> DataFrame:
        """Return each non-empty document's topic mixture as ``(key, topic, weight)`` rows."""
        mixtures = _build_document_blocks(df, key).map_rows(
            self.counts, self._expectation().mixtures
        )
        return mixtures.select("id", F.posexplode("vector")).toDF(
            key, "topic", "weight"
        )

    def numbered_mixtures(
        self, documents: DataFrame, key: str = "line_id"
    ) -> DataFrame:
        """Return the mixtures with a 0-based ``doc_index`` over all documents in ``key`` order."""
        doc_indices = with_row_index(documents.select(key), [key], "doc_index")
        return doc_indices.join(self.transform(documents, key), key)

    def ranked_terms(self, vocabulary_size: int | None = None) -> DataFrame:
        """Return counts, ``probability`` and ``term_rank`` for each ``topic`` and ``term``.

        Ranks start at 1, and ties go to the lower term id. If ``vocabulary_size`` is given, unseen
        terms with ids below it are also included.
        """
        counts = self.counts.to_frame()
        if vocabulary_size is not None and vocabulary_size > self.counts.count:
            zeros = F.array_repeat(F.lit(0.0), self.counts.width)
            all_terms = counts.sparkSession.range(vocabulary_size).join(
                counts, "id", "left"
            )
            counts = all_terms.withColumn("vector", F.coalesce("vector", zeros))
        topic_total = constant_array(self.counts.total().tolist())[F.col("topic")]
        terms = counts.select(
            F.col("id").alias("term"),
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x).alias(
                "term_total"
            ),
            F.posexplode("vector").alias("topic", "expected_count"),
        ).withColumn("probability", F.try_divide("expected_count", topic_total))
        ranked = with_row_index(
            terms, [-F.col("expected_count"), "term"], "term_rank", ["topic"]
        )
        rank = (F.col("term_rank") + 1).cast("int").alias("term_rank")
        return ranked.select(
            "topic", "term", "term_total", "expected_count", "probability", rank
        )

    def improved(self, documents: RowBlocks) -> TopicModel:
        """Run one EM iteration over the training documents and return the updated model."""
        kernel = self._expectation().term_counts
        counts = documents.sum_columns(self.counts, kernel, self.counts.width)
        return replace(self, counts=counts)

    def _expectation(self) -> _EStep:
        term_prior = self.topic_concentration - 1
        totals = self.counts.total() + term_prior * self.counts.count
        return _EStep(
            self.document_concentration - 1, term_prior, totals, self.tolerance
        )

    def _describe(self) -> dict[str, Any]:
        return {
            "document_concentration": self.document_concentration,
            "topic_concentration": self.topic_concentration,
            "tolerance": self.tolerance,
        }

    def _save_tables(self, path: str) -> None:
        self.counts.save(f"{path}/counts")

    def _same_tables(self, other: Self) -> bool:
        return self.counts.same_as(other.counts)

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        return cls(KeyedVectors.load(spark, f"{path}/counts"), **metadata)


@dataclass(frozen=True)
class LatentDirichletAllocation:
    """MAP estimator for LDA with symmetric Dirichlet priors. Both concentrations must exceed 1.

    Attributes:
        tolerance: A document's mixture has converged when no topic weight changes by more than this.
    """

    topics: int = 3
    document_concentration: float = 5.0
    topic_concentration: float = 5.0
    iterations: int = 20
    checkpoint_interval: int = 10
    tolerance: float = _TOLERANCE
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.document_concentration, self.topic_concentration) <= 1:
            raise ValueError("both concentrations must exceed 1")
        if self.tolerance < 1e-12:
            raise ValueError(f"tolerance must be at least 1e-12, not {self.tolerance}")

    def fit(
        self,
        documents: DataFrame,
        key: str = "line_id",
        checkpoint_path: str | None = None,
    ) -> TopicModel:
        """Fit the topics, checkpointing their counts every ``checkpoint_interval`` iterations.

        To resume an interrupted fit from its last complete checkpoint, use the same documents,
        settings and ``checkpoint_path``.
        """
        spark = documents.sparkSession
        checkpoints = VersionedDirectory(
            spark, checkpoint_path or new_storage_path(spark, "topics")
        )
        with _build_document_blocks(documents, key) as blocks:
            if blocks.column_count == 0:
                raise NotEnoughData("the documents hold no tokens")
            latest = checkpoints.latest()
            counts = (
                KeyedVectors.load(spark, latest.path)
                if latest
                else self._random_counts(blocks)
            )
            priors = self.document_concentration, self.topic_concentration
            model = TopicModel(counts, *priors, self.tolerance)
            for iteration in range(
                latest.number + 1 if latest else 1, self.iterations + 1
            ):
                model = model.improved(blocks)
                if iteration % self.checkpoint_interval == 0:
                    checkpoints.publish(iteration, model.counts.save)
        return model

    def _random_counts(self, blocks: RowBlocks) -> KeyedVectors:
        """Initialize random counts well above the prior to break the symmetry between topics."""
        seed = self.seed
        num_topics = self.topics
        scale = 100 * self.topic_concentration
        return blocks.column_vectors(
            num_topics, lambda ids: scale * keyed_uniform_vectors(ids, seed, num_topics)
        )
