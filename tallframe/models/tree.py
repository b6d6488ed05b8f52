"""Classification trees for sparse points, trained with one distributed histogram per level.

Spark's built-in tree expands every row to the full feature width. This one counts only stored
entries and derives zero counts from each node's totals, so the cost depends on the entries alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData
from tallframe.functions.scalars import constant_array
from tallframe.limits import Limits
from tallframe.linalg.blocks import RowBlocks
from tallframe.linalg.keyed import KeyedVectors
from tallframe.linalg.packing import Block, to_matrix_rows
from tallframe.models.tree_model import ROOT_ID, Node, FlatTree, TreeModel
from tallframe.operators.joins import lookup_join
from tallframe.storage import materialize

# As in Spark's built-in trees, a node id must fit in 32 bits.
MAX_DEPTH = 30

# Values are counted in cells formed by overlaying a uniform grid and a logarithmic grid.
_EVEN_CELLS_PER_BIN = 8
_CELLS_PER_DOUBLING = 8


@dataclass(frozen=True)
class DecisionTree:
    """Greedy decision tree classifier for points with ``indices``, ``entries`` and a ``label``.

    Attributes:
        impurity: ``gini`` or ``entropy``.
        bins: Maximum number of bins per feature. Edges are quantiles, and 0 has its own bin.
        classes: Number of classes. Labels must be integers in ``[0, classes)``.
        categorical: Arity of each categorical feature, by 0-based index. Values must be integers
            in ``[0, arity)``. Categories are sorted by their proportion of class 0 and split once,
            which finds the optimal subset for binary classification.
    """

    depth: int = 5
    bins: int = 32
    classes: int = 2
    categorical: Mapping[int, int] = field(default_factory=dict)
    impurity: str = "gini"

    def __post_init__(self) -> None:
        if self.impurity not in _GAIN_FUNCTIONS:
            raise ValueError(
                f"impurity must be {' or '.join(_GAIN_FUNCTIONS)}, not {self.impurity!r}"
            )
        if not 0 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"depth must lie between 0 and {MAX_DEPTH}, not {self.depth}"
            )
        if self.bins < max([4, *self.categorical.values()]):
            raise ValueError(
                "bins must be at least 4, and at least every categorical arity"
            )

    def fit(self, points: DataFrame, key: str = "line_id") -> TreeModel:
        """Fit the tree, batching leaves so each pass's histograms fit the broadcast limit."""
        nodes = {ROOT_ID: Node(self._class_totals(points))}
        binning = self._binning(points)
        broadcast_limit = Limits.of(points.sparkSession).broadcast_values
        leaves_per_pass = max(
            1, broadcast_limit // max(1, binning.count * self.bins * self.classes)
        )
        with RowBlocks(
            to_matrix_rows(points, key, F.col("label").cast("int"))
        ) as blocks:
            for level in range(self.depth if binning.count else 0):
                impure_leaves = sorted(
                    n for n, node in nodes.items() if n >= 2**level and not node.is_pure
                )
                for start in range(0, len(impure_leaves), leaves_per_pass):
                    leaves = impure_leaves[start : start + leaves_per_pass]
                    nodes |= self._split_leaves(
                        blocks, binning, TreeModel(nodes), leaves
                    )
        return TreeModel(nodes)

    def _class_totals(self, points: DataFrame) -> list[int]:
        count_exprs = (
            F.count_if(F.col("label") == label) for label in range(self.classes)
        )
        total, *counts = points.agg(F.count("*"), *count_exprs).first()
        if total == 0:
            raise NotEnoughData("there are no points to fit")
        if total != sum(counts):
            raise ValueError(f"labels must be whole numbers below {self.classes}")
        return counts

    def _binning(self, points: DataFrame) -> KeyedVectors:
        """Return a vector per feature: a categorical flag (1 or 0), then the upper bin edges."""
        cells = self._value_cells(points)
        value = F.col("value")
        arity = self._arity(F.col("feature"))
        error_message = F.format_string(
            "feature %d has a value that is no category", "feature"
        )

        # Three edges are fixed: the largest negative value, 0 and infinity.
        feature_window = Window.partitionBy("feature")
        cumulative = F.sum("n").over(feature_window.orderBy("value"))
        scale = F.try_divide(F.lit(self.bins - 2), F.sum("n").over(feature_window))
        start_bin, end_bin = (
            F.floor(count * scale) for count in (cumulative - F.col("n"), cumulative)
        )
        cells = cells.withColumn(
            "is_quantile", start_bin < F.least(end_bin, F.lit(self.bins - 3))
        )
        quantiles = F.collect_list(F.when(F.col("is_quantile"), value))
        fixed_edges = F.array(F.max(F.when(value < 0, value)), F.lit(0.0))
        edges = (
            F.when(~F.every("is_allowed"), F.raise_error(error_message))
            .when(arity.isNotNull(), F.sequence(F.lit(0), arity - 1))
            .otherwise(
                F.sort_array(F.array_compact(F.array_union(quantiles, fixed_edges)))
            )
        )
        categorical_flag = F.array(arity.isNotNull().cast("double"))
        vector = F.concat(
            categorical_flag, edges, F.array_repeat(F.lit(math.inf), self.bins)
        )
        table = cells.groupBy("feature").agg(
            F.slice(vector, 1, self.bins + 1).alias("vector")
        )
        table = materialize(
            table.select(F.col("feature").cast("long").alias("id"), "vector")
        )
        return KeyedVectors.hold(table, table.count(), self.bins + 1, stored=True)

    def _value_cells(self, points: DataFrame) -> DataFrame:
        """Return the non-zero count ``n`` and the maximum ``value`` for each feature and cell.

        Summing counts is order-independent, so the tree never depends on the partitioning. The
        uniform grid resolves closely spaced values, and the logarithmic grid handles features with
        extreme outliers. Cells that are still too coarse are subdivided.
        """
        entries = points.select(
            "entries", F.posexplode("indices").alias("place", "feature")
        )
        nonzero_value = F.nullif(F.get("entries", "place"), F.lit(0.0)).alias("value")
        entries = entries.select("feature", nonzero_value)
        value = F.col("value")
        half_span = (F.max(value) / 2 - F.min(value) / 2).alias("half_span")
        spans = materialize(entries.groupBy("feature").agg(half_span))
        entries = lookup_join(
            entries, spans, ["feature"], table_values=2 * spans.count()
        )

        scaled = F.try_divide(value, "half_span") * (
            _EVEN_CELLS_PER_BIN * self.bins / 2
        )
        grid_keys = (
            F.signum(value),
            F.rint(scaled),
            F.rint(F.log2(F.abs(value)) * _CELLS_PER_DOUBLING),
        )
        arity = self._arity(F.col("feature"))
        is_allowed = arity.isNull() | ((value % 1 == 0) & value.between(0, arity - 1))
        cells = entries.withColumn("is_allowed", is_allowed).groupBy(
            "feature", *grid_keys
        )
        return self._refined(_aggregate_cells(cells), entries)

    def _refined(self, cells: DataFrame, entries: DataFrame) -> DataFrame:
        """Subdivide cells until each has one distinct value or at most the average bin count."""
        value = F.col("value")
        cell_min = F.col("cell.least")
        cell_max = F.col("cell.value")
        count_per_bin = F.sum("n").over(Window.partitionBy("feature")) / self.bins
        is_oversized = (
            (F.col("n") > count_per_bin)
            & (F.col("least") < value)
            & F.col("is_allowed")
        )
        while True:
            cells = materialize(cells.withColumn("is_crowded", is_oversized))
            oversized = cells.filter("is_crowded")
            resolved = cells.filter("NOT is_crowded")
            if not (count := oversized.count()):
                return cells.drop("is_crowded")
            spans = F.collect_list(F.struct("least", "value")).alias("spans")
            spans_df = oversized.groupBy("feature").agg(spans)
            matched = lookup_join(
                entries, spans_df, ["feature"], table_values=3 * count
            )
            matching_spans = F.filter(
                "spans", lambda span: value.between(span["least"], span["value"])
            )
            matched = matched.withColumn("cell", F.explode(matching_spans))
            subcell = F.floor(
                (value - cell_min)
                / (cell_max - cell_min)
                * (_EVEN_CELLS_PER_BIN * self.bins)
            )
            subcells = matched.withColumn("is_allowed", F.lit(True)).groupBy(
                "feature", "cell", subcell
            )
            cells = resolved.drop("is_crowded").unionByName(_aggregate_cells(subcells))

    def _arity(self, feature: Column) -> Column:
        features = constant_array(list(self.categorical), "int")
        arities = constant_array(list(self.categorical.values()), "int")
        return F.try_element_at(F.map_from_arrays(features, arities), feature)

    def _split_leaves(
        self,
        blocks: RowBlocks,
        binning: KeyedVectors,
        tree: TreeModel,
        leaves: list[int],
    ) -> dict[int, Node]:
        """Split the ``leaves`` whose impurity can be reduced; return them and their children."""
        kernel = partial(
            _build_histograms, tree.router(), np.array(leaves), self.classes
        )
        width = len(leaves) * self.bins * self.classes
        features = blocks.sum_columns(binning, kernel, width, after=binning)
        totals = np.array([tree.nodes[leaf].counts for leaf in leaves])
        evaluate_splits = partial(
            _evaluate_splits, _GAIN_FUNCTIONS[self.impurity], totals, self.bins
        )
        best_features = features.map(
            lambda rows: evaluate_splits(rows).gains.max(axis=2)
        ).argmax()

        new_nodes = {}
        for i, (leaf, row) in enumerate(zip(leaves, features.take(best_features))):
            gains, edges, left = (values[0, i] for values in evaluate_splits(row[None]))
            if gains.max() == 0:
                continue
            best_bin = gains.argmax()
            node = replace(tree.nodes[leaf], feature=int(best_features[i]))
            if node.feature in self.categorical:
                categories = edges[: best_bin + 1]
                new_nodes[leaf] = replace(
                    node, categories=sorted(categories[categories < math.inf].tolist())
                )
            else:
                new_nodes[leaf] = replace(node, threshold=float(edges[best_bin]))
            new_nodes[2 * leaf] = Node(left[best_bin].astype(int).tolist())
            new_nodes[2 * leaf + 1] = Node(
                (node.counts - left[best_bin]).astype(int).tolist()
            )
        return new_nodes


def _aggregate_cells(cells: GroupedData) -> DataFrame:
    aggregates = {
        "n": F.count("value"),
        "least": F.min("value"),
        "value": F.max("value"),
        "is_allowed": F.every("is_allowed"),
    }
    return cells.agg(*(expr.alias(name) for name, expr in aggregates.items())).select(
        "feature", *aggregates
    )


def _build_histograms(
    router: FlatTree,
    leaves: np.ndarray,
    classes: int,
    block: Block,
    binning: np.ndarray,
) -> np.ndarray:
    """Count each feature's stored entries by leaf, bin and class."""
    edges = binning[:, 1:].ravel()
    bins = binning.shape[1] - 1
    # Vectorized binary search for each entry's bin among its feature's edges.
    edge_offsets = block.places * bins
    bin_indices = np.zeros(len(block.places), np.intp)
    for power in reversed(range((bins - 1).bit_length())):
        probe = np.minimum(bin_indices + 2**power, bins) - 1
        bin_indices += 2**power * (edges[edge_offsets + probe] < block.values)

    leaf_ids = router.leaves(
        block.lengths, block.column_ids[block.places], block.values
    )
    width = len(leaves) * bins * classes
    point_offsets = np.searchsorted(leaves, leaf_ids) * bins * classes + block.labels
    flat_indices = (
        block.places * width + bin_indices * classes + block.per_entry(point_offsets)
    )
    selected = flat_indices[block.per_entry(np.isin(leaf_ids, leaves))]
    return (
        np.bincount(selected, minlength=len(binning) * width)
        .reshape(-1, width)
        .astype(float)
    )


class _SplitCandidates(NamedTuple):
    """Gain, edge and left class counts for a split after each bin, by feature, leaf, sorted bin."""

    gains: np.ndarray
    edges: np.ndarray
    left: np.ndarray


def _evaluate_splits(
    gain: Callable, totals: np.ndarray, bins: int, features: np.ndarray
) -> _SplitCandidates:
    """Evaluate all candidate splits. Each ``features`` row is a binning followed by histograms."""
    is_categorical = features[:, None, :1]
    edges = features[:, None, 1 : bins + 1]
    stored_counts = features[:, bins + 1 :].reshape(
        -1, len(totals), bins, totals.shape[1]
    )
    implicit_zeros = totals[:, None] - stored_counts.sum(axis=2, keepdims=True)
    counts = stored_counts + (edges == 0)[..., None] * implicit_zeros

    bin_order = np.argsort(
        is_categorical * _class_proportions(counts)[..., 0], kind="stable"
    )
    left = np.take_along_axis(counts, bin_order[..., None], axis=2).cumsum(axis=2)
    gains = gain(left, totals[:, None] - left)
    return _SplitCandidates(gains, np.take_along_axis(edges, bin_order, axis=2), left)


def _gini_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distance = (
        (_class_proportions(left) - _class_proportions(right)) ** 2
    ).sum(axis=-1)
    return left.sum(axis=-1) * right.sum(axis=-1) * squared_distance


def _entropy_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    children = np.stack([left, right])
    parent_proportions = _class_proportions(left + right)
    ratios = np.divide(
        _class_proportions(children),
        parent_proportions,
        out=np.ones(children.shape),
        where=children > 0,
    )
    return (children * np.log(ratios)).sum(axis=(0, -1)).clip(0)


# Weighted impurity decrease, up to a per-leaf factor. These formulations give exactly 0 if a child
# is empty or both children have the same class proportions.
_GAIN_FUNCTIONS = {"gini": _gini_gain, "entropy": _entropy_gain}


def _class_proportions(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
