"""A binary random forest classifier, trained with Spark ML and scored as a plain SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData
from tallframe.functions.scalars import bind, constant_array
from tallframe.storage import materialize

_NODE_TYPE = "struct<feature int, threshold double, left int, right int, vote int>"
# Matches a split or a leaf in Spark's ``toDebugString``, which lists each tree in preorder.
_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Trees in a flat node list. Leaves point to themselves, so traversals take ``depth`` steps."""

    nodes: list[dict[str, float]]
    roots: list[int]
    depth: int

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int, depth: int, max_rows: int, seed: int
    ) -> Forest:
        """Train on ``features`` (an array of doubles) and a boolean ``label``.

        Examples are sorted by hash and limited to the first ``max_rows``, so the model does not
        depend on how the input is partitioned.
        """
        sort_key = F.xxhash64(F.lit(seed), "features", "label")
        sample = materialize(examples.orderBy(sort_key).limit(max_rows))
        if sample.agg(F.count_distinct("label")).first()[0] < 2:
            raise NotEnoughData("a forest needs examples of both labels")
        features = array_to_vector("features").alias("features")
        training_df = sample.select(features, F.col("label").cast("int"))
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=depth, seed=seed
        )
        node_matches = _NODE.finditer(classifier.fit(training_df).toDebugString)
        nodes: list[dict[str, float]] = []
        roots = [_parse_subtree(node_matches, nodes) for _ in range(num_trees)]
        return cls(nodes, roots, depth)

    def votes(self, examples: Column) -> Column:
        """Return the fraction of trees that vote true for each feature array in ``examples``."""

        def score_examples(nodes: Column) -> Column:
            return F.transform(examples, lambda features: self._walk(nodes, features))

        return bind(constant_array(self.nodes, _NODE_TYPE), score_examples)

    def _walk(self, nodes: Column, features: Column) -> Column:
        def descend(node_idx: Column, _: Column) -> Column:
            node = nodes[node_idx]
            goes_left = features[node["feature"]] <= node["threshold"]
            return F.when(goes_left, node["left"]).otherwise(node["right"])

        def add_vote(votes: Column, root: Column) -> Column:
            leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
            return votes + nodes[leaf]["vote"]

        return F.aggregate(constant_array(self.roots, "int"), F.lit(0), add_vote) / len(
            self.roots
        )


def _parse_subtree(
    node_matches: Iterator[re.Match[str]], nodes: list[dict[str, float]]
) -> int:
    """Append the next node and its descendants to ``nodes``, and return its index."""
    feature, threshold, prediction = next(node_matches).groups()
    node_idx = len(nodes)
    node = {
        "feature": 0,
        "threshold": 0.0,
        "left": node_idx,
        "right": node_idx,
        "vote": 0,
    }
    nodes.append(node)
    if prediction is None:
        left = _parse_subtree(node_matches, nodes)
        right = _parse_subtree(node_matches, nodes)
        node.update(
            feature=int(feature), threshold=float(threshold), left=left, right=right
        )
    else:
        node.update(vote=int(float(prediction)))
    return node_idx
