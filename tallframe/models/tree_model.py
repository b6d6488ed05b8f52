"""A fitted classification tree: nodes, decision rules and traversal for prediction."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.linalg.arrays import list_lengths, flatten_lists, sum_runs
from tallframe.models.base import Model
from tallframe.sources.local import create_local_dataframe

ROOT_ID = 1


@dataclass(frozen=True)
class Node:
    """A tree node with per-class training ``counts`` and, unless it is a leaf, a split.

    A point goes left if its value for ``feature`` (0-based) is at most ``threshold`` or, for a
    categorical feature, is in ``categories``.
    """

    counts: list[int]
    feature: int | None = None
    threshold: float | None = None
    categories: list[float] | None = None

    @property
    def prediction(self) -> int:
        """The majority class; ties go to the lowest label."""
        return self.counts.index(max(self.counts))

    @property
    def is_pure(self) -> bool:
        """Whether all of the node's points belong to the same class."""
        return max(self.counts) == sum(self.counts)

    @property
    def written_feature(self) -> int | None:
        """The 1-based feature index, as used in the input files."""
        return None if self.feature is None else self.feature + 1


class FlatTree(NamedTuple):
    """A tree as arrays sorted by node id, for use on executors. Missing node fields are NaN."""

    ids: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    categories: np.ndarray

    def leaves(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return each sparse point's leaf id, using a vectorized level-by-level traversal."""
        node_ids = np.full(len(lengths), ROOT_ID)
        for _ in range(int(self.ids[-1]).bit_length() - 1):
            node_indices = np.searchsorted(self.ids, node_ids)
            feature = self.features[node_indices]
            value = sum_runs(
                np.where(columns == np.repeat(feature, lengths), values, 0.0), lengths
            )
            in_categories = (self.categories[node_indices] == value[:, None]).any(
                axis=1
            )
            goes_right = ~((value <= self.thresholds[node_indices]) | in_categories)
            node_ids = np.where(np.isnan(feature), node_ids, 2 * node_ids + goes_right)
        return node_ids


@dataclass(frozen=True)
class TreeModel(Model):
    """A fitted tree with nodes keyed by id: the root is 1, and *k* has children 2k (left), 2k + 1."""

    nodes: dict[int, Node]

    def cut_to(self, depth: int) -> TreeModel:
        """Return the tree truncated to ``depth``, which is equivalent to fitting at that depth."""
        upper_nodes = {
            node_id: node for node_id, node in self.nodes.items() if node_id < 2**depth
        }
        leaves = {
            n: Node(node.counts) for n, node in self.nodes.items() if n >> depth == 1
        }
        return TreeModel(upper_nodes | leaves)

    def training_error(self) -> float:
        """Return the fraction of misclassified training points."""
        leaves = [node.counts for node in self.nodes.values() if node.feature is None]
        return sum(sum(counts) - max(counts) for counts in leaves) / sum(
            self.nodes[ROOT_ID].counts
        )

    def router(self) -> FlatTree:
        """Flatten the splits into arrays for use on executors."""
        ids, nodes = zip(*sorted(self.nodes.items()))
        category_lists = [node.categories or [] for node in nodes]
        max_length = max(map(len, category_lists))
        return FlatTree(
            np.array(ids),
            np.array([node.feature for node in nodes], float),
            np.array([node.threshold for node in nodes], float),
            np.array(
                [cats + [None] * (max_length - len(cats)) for cats in category_lists],
                float,
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_id`` and ``prediction`` to rows with ``indices`` and ``entries``."""
        flat_tree = self.router()
        predictions = np.array(
            [self.nodes[node_id].prediction for node_id in flat_tree.ids], np.int32
        )

        @F.arrow_udf("leaf_id int, prediction int")
        def classify(indices: pa.Array, entries: pa.Array) -> pa.Array:
            leaf_ids = flat_tree.leaves(
                list_lengths(indices), flatten_lists(indices), flatten_lists(entries)
            )
            fields = [
                leaf_ids.astype(np.int32),
                predictions[np.searchsorted(flat_tree.ids, leaf_ids)],
            ]
            return pa.StructArray.from_arrays(fields, ["leaf_id", "prediction"])

        classified = df.withColumn("_leaf", classify("indices", "entries"))
        return classified.select(*df.columns, "_leaf.*")

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with 1-based feature indices."""
        rows = [
            (
                n,
                node.written_feature,
                node.threshold,
                node.categories,
                node.counts,
                node.prediction,
            )
            for n, node in sorted(self.nodes.items())
        ]
        schema = (
            "node_id int, feature_index int, threshold double, categories array<double>, "
            "class_counts array<long>, prediction int"
        )
        return create_local_dataframe(spark, rows, schema)

    def rules(self) -> str:
        """Format the tree as nested if/else rules, with 1-based feature indices."""
        return "".join(self._rule_lines(ROOT_ID, ""))

    def _rule_lines(self, node_id: int, indent: str) -> Iterator[str]:
        node = self.nodes[node_id]
        if node.feature is None:
            yield f"{indent}predict {node.prediction} (training lines per class: {node.counts})\n"
            return
        condition = (
            f"<= {node.threshold!r}"
            if node.categories is None
            else f"in {node.categories}"
        )
        yield f"{indent}if feature {node.written_feature} {condition}:\n"
        yield from self._rule_lines(2 * node_id, indent + "  ")
        yield f"{indent}else:\n"
        yield from self._rule_lines(2 * node_id + 1, indent + "  ")

    def _describe(self) -> dict[str, Any]:
        return {
            "nodes": {
                str(node_id): asdict(node)
                for node_id, node in sorted(self.nodes.items())
            }
        }

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        return cls(
            {int(node_id): Node(**node) for node_id, node in metadata["nodes"].items()}
        )
