"""Tests that results are independent of input size, partitioning and execution plan."""

from __future__ import annotations

import math
import operator
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tallframe.linalg.keyed import LocalVectors, DistributedVectors
from tallframe.models.factorization import AlternatingLeastSquares
from tallframe.models.item_tree import ItemTree
from tallframe.models.kmeans import KMeans
from tallframe.models.linear import LinearSvm
from tallframe.models.softmax import MultinomialLogisticRegression
from tallframe.models.topics import TopicModel
from tallframe.models.tree import DecisionTree
from tallframe.operators import custom, sampling
from tallframe.operators.ordering import Ordering
from tallframe.operators.partitions import fold_partitions
from tallframe.plans.inputs import SPARSE_BINARY
from tallframe.sources.lines import count_lines, write_text
from tallframe.storage import materialize, get_shared_dir
from tests.support import (
    assert_rows_equal,
    collect_columns,
    make_dataframe,
    override_limits,
    explain_plan,
)
from tests.test_models import (
    RATING_SCHEMA,
    make_dense_points,
    make_sparse_points,
    collect_vectors,
)


def test_softmax_updates_are_independent_of_weight_count(spark):
    x = np.random.default_rng(0).normal(np.eye(3)[np.arange(30) % 3])
    estimator = MultinomialLogisticRegression(iterations=3)
    narrow_model = estimator.fit(make_dense_points(spark, x, np.arange(30) % 3))
    wide_model = estimator.fit(
        make_dense_points(spark, np.pad(x, [(0, 0), (0, 600)]), np.arange(30) % 3)
    )
    with override_limits(spark, task_rows=64, broadcast_values=2):
        distributed_model = estimator.fit(
            make_sparse_points(spark, x, np.arange(30) % 3)
        )
    assert isinstance(distributed_model.weights, DistributedVectors)
    for model in (wide_model, distributed_model):
        assert_allclose(
            collect_vectors(model.weights)[:3], collect_vectors(narrow_model.weights)
        )


@pytest.mark.parametrize("replacement", [True, False])
def test_smaller_sample_is_prefix_of_larger_sample(spark, replacement):
    def collect_sample(size):
        return sorted(
            sampling.sample_exact(
                spark.range(50_000), "id", size, 1, replacement
            ).collect()
        )

    assert collect_sample(32) == collect_sample(33)[:32] == collect_sample(5000)[:32]


def test_sample_fraction_with_replacement_has_poisson_counts(spark):
    sample_df = sampling.sample_fraction(
        spark.range(20_000), "id", 1.5, seed=0, replacement=True
    )
    frequencies = (
        np.bincount(np.bincount(collect_columns(sample_df, "id").id))[:5] / 20_000
    )
    assert_allclose(
        frequencies,
        [1.5**n / math.exp(1.5) / math.factorial(n) for n in range(5)],
        atol=0.01,
    )


def test_decision_tree_is_independent_of_partition_count(spark, data_dir):
    points_df = materialize(
        SPARSE_BINARY.usable(spark, str(Path(data_dir).with_name("sf0.1")))
    )
    assert DecisionTree().fit(points_df.repartition(2)) == DecisionTree().fit(
        points_df.repartition(8)
    )


def test_binning_handles_close_values_or_an_extreme_outlier(spark):
    steps = np.arange(64.0)
    for values in (1.7e9 + steps, np.r_[1.1 ** steps[:-1], 1e300]):
        tree = DecisionTree(depth=1, bins=34).fit(
            make_sparse_points(spark, values[:, None], steps > 31)
        )
        assert tree.training_error() == 0


def test_binning_handles_close_values_combined_with_outliers(spark, either_plan):
    steps = np.arange(64.0)
    for values in (
        np.r_[1000 + steps[:-1] / 2, 1e9],
        np.r_[1000 + steps[:-2] / 1e6, 1050, 1e9],
    ):
        tree = DecisionTree(depth=1, bins=34).fit(
            make_sparse_points(spark, values[:, None], steps > 31)
        )
        assert tree.training_error() == 0


def test_decision_tree_supports_depth_above_sixteen(spark):
    points_df = make_sparse_points(spark, np.eye(40, 18), np.arange(40) < 18)
    tree = DecisionTree(depth=30, impurity="entropy").fit(points_df)
    assert max(tree.nodes).bit_length() == 19 and tree.training_error() == 0


def test_mixtures_converge_on_overlapping_topics(spark):
    counts = np.array([[6000.0, 4000.0], [4000.0, 6000.0]])
    model = TopicModel(
        LocalVectors(spark, np.arange(2), counts), 1.001, 1.001, tolerance=1e-9
    )
    mixtures_df = model.transform(make_sparse_points(spark, [[580, 420], [500, 500]]))
    assert_allclose(
        collect_columns(mixtures_df, "line_id", "topic").weight,
        [0.9, 0.1, 0.5, 0.5],
        atol=1e-3,
    )


@pytest.mark.parametrize("start", ["k-means||", "random"])
def test_kmeans_initialization_is_independent_of_partition_count(spark, start):
    points_df = make_dense_points(spark, np.random.default_rng(0).normal(size=(500, 2)))
    estimator = KMeans(iterations=1, start=start)
    baseline_centroids, repartitioned_centroids = (
        estimator.fit(points_df.repartition(n)).coordinates for n in (1, 7)
    )
    assert len(baseline_centroids) == 4
    assert_allclose(baseline_centroids, repartitioned_centroids)


def test_distributed_fits_do_not_accumulate_files_across_iterations(spark, tight):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    ratings_df = make_dataframe(
        spark, [(n % 3, n % 4, 1.0 + n) for n in range(8)], RATING_SCHEMA
    )
    points_df = make_sparse_points(spark, np.eye(4), [0, 1, 0, 1])

    def fit_and_count_new_paths(estimator, df):
        existing_paths = set(shared_dir.iterdir())
        estimator.fit(df)
        return len(set(shared_dir.iterdir()) - existing_paths)

    assert fit_and_count_new_paths(LinearSvm(steps=6), points_df) <= 5
    assert (
        fit_and_count_new_paths(
            AlternatingLeastSquares(rank=2, iterations=4), ratings_df
        )
        <= 7
    )


def test_fraction_of_pairs_scored_decreases_with_item_count():
    rng = np.random.default_rng(0)
    scored_fractions = []
    users = rng.normal(size=(200, 5))
    no_exclusions = (np.empty(0, int), np.empty(0, int))
    for n_items in (2000, 20_000):
        items = rng.normal(size=(n_items, 5))
        # Normalize to unit length so that no item can be pruned by its norm alone.
        tree = ItemTree(items / np.linalg.norm(items, axis=1, keepdims=True), users)
        tree.contenders(users, no_exclusions, 10)
        scored_fractions.append(tree.scored / 200 / n_items)
    assert scored_fractions[1] < scored_fractions[0] / 2


def test_range_boundary_search_uses_whole_stage_codegen(spark):
    with override_limits(spark, task_rows=10):
        ordering = Ordering(spark.range(1000), ["id"])
    assert ordering.range_count > 64
    assert all(
        "*(" in line
        for line in explain_plan(ordering.with_range(), "simple").split("\n")[1:]
        if line
    )


def test_fold_runs_one_task_per_partition_with_tree_aggregation(spark, tight):
    df = spark.range(20, numPartitions=20)
    assert fold_partitions(df, lambda batches: [1], operator.add) == 20


def test_accumulators_match_spark_group_by_with_tree_aggregation(spark, tight):
    sum_accumulator = custom.Accumulator(
        int, operator.add, operator.add, lambda n: (n,), "total long"
    )
    float_key = F.lit([math.nan, 0.0, -0.0, None])[F.col("id") % 4]
    keys = {"x": float_key, "nested": F.struct(F.array(float_key).alias("list"))}
    df = spark.range(60, numPartitions=6).withColumns(keys)
    for group_keys in ([], list(keys)):
        expected = df.groupBy(*group_keys).sum("id").collect()
        assert_rows_equal(
            custom.accumulate(df, "id", sum_accumulator, group_keys), expected
        )


def test_text_round_trip_preserves_leading_byte_order_marks(spark, tmp_path):
    lines_df = make_dataframe(
        spark, zip(["\ufeffa", "\ufeffa", None, "", "a", "\ufeff"]), "line string"
    )
    write_text(lines_df, f"{tmp_path}/text")
    expected = [("\ufeffa", 2), ("", 1), ("a", 1), ("\ufeff", 1)]
    assert_rows_equal(count_lines(spark, f"{tmp_path}/text"), expected)
