"""Tests for model selection, resampling and batch scoring against brute-force references."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tallframe.plans import discovery, inputs, supervised
from tests import brute_force
from tests.support import collect_columns
from tests.test_learned_queries import usable


@pytest.fixture(scope="module")
def sparse(data_dir):
    return usable(inputs.SPARSE, data_dir)


def test_batch_scoring_uses_same_models_as_training_jobs(spark, data_dir, sparse):
    result = collect_columns(supervised.batch_scoring_job(spark, data_dir), "line_id")
    train_mask = sparse.trains & np.isin(sparse.label, [0, 1])
    weights = brute_force.gradient_descent(
        sparse.x[train_mask], sparse.label[train_mask], "hinge", penalty=0.01
    )
    has_label = ~np.isnan(result.label)
    assert_array_equal(result.line_id[has_label], sparse.line_id)
    assert_allclose(result.margin[has_label], sparse.x @ weights, atol=1e-10)
    assert_array_equal(result.svm_prediction, result.margin > 0)
    tree_result = collect_columns(
        supervised.decision_tree_job(spark, data_dir), "line_id"
    )
    assert_array_equal(
        result.tree_prediction[np.isin(result.line_id, tree_result.line_id)],
        tree_result.prediction,
    )


def test_sparse_softmax_approaches_minimum_log_loss(spark, data_dir, sparse):
    result = collect_columns(
        supervised.sparse_multinomial_job(spark, data_dir), "line_id"
    )
    valid_mask = np.isin(sparse.label, range(10))
    probabilities = np.stack(result.probabilities)
    assert_array_equal(result.line_id, sparse.line_id[valid_mask])
    assert_allclose(probabilities.sum(axis=1), 1)
    assert_array_equal(result.prediction, probabilities.argmax(axis=1))
    labels, class_indices = np.unique(
        result.label[result.is_train], return_inverse=True
    )
    assert not np.delete(probabilities, labels, axis=1).any()
    loss = -np.log(probabilities[result.is_train, result.label[result.is_train]]).mean()
    assert (
        loss
        < brute_force.min_log_loss(
            sparse.x[valid_mask & sparse.trains], class_indices, 25
        )
        + 0.02
    )


def test_cross_validation_matches_unbinned_trees_and_selects_lowest_error(
    spark, data_dir
):
    dataset = usable(inputs.SPARSE_BINARY, data_dir)
    fold = np.array(
        [
            int(hashlib.md5(b"11:%d" % n).hexdigest()[:8], 16) % 3
            for n in dataset.line_id
        ]
    )
    cv_results = supervised.tree_cross_validation_job(spark, data_dir).toPandas()
    assert len(cv_results) == 12 and cv_results.is_best.sum() == 3
    assert_array_equal(cv_results.n_test, np.bincount(fold)[cv_results.fold])
    assert_allclose(
        cv_results.cv_error,
        cv_results.groupby(["impurity", "max_depth"]).test_error.transform("mean"),
    )
    assert_allclose(cv_results.cv_error[cv_results.is_best], cv_results.cv_error.min())
    for row in cv_results[cv_results.fold == 0].itertuples():
        errors = brute_force.tree_errors(
            dataset.x[fold > 0], dataset.label[fold > 0], row.max_depth
        )
        assert row.train_error == pytest.approx(errors / row.n_train, abs=0.03)


def test_kmeans_selection_reports_converged_clusters_and_exact_silhouettes(
    spark, data_dir
):
    x = usable(inputs.VECTORS, data_dir).x
    results = discovery.kmeans_selection_job(spark, data_dir).toPandas()
    assert_allclose(results.silhouette[results.is_best], results.silhouette.max())
    for (_, k), run in results.groupby(["init_mode", "k"]):
        sq_distances = ((x[:, None] - np.stack(run.centre)) ** 2).sum(axis=2)
        membership = np.eye(k)[sq_distances.argmin(axis=1)]
        sizes = membership.sum(axis=0)
        sq_norms = (x**2).sum(axis=1)
        assert_array_equal(run.n_points, sizes)
        assert_allclose(run.total_cost, sq_distances.min(axis=1).sum())
        centroids = membership.T @ x / sizes[:, None]
        assert ((x - membership @ centroids) ** 2).sum() > 0.99 * run.total_cost.max()
        sq_distance_sums = (
            np.outer(sq_norms, sizes)
            + sq_norms @ membership
            - 2 * x @ (x.T @ membership)
        )
        n_other_members = membership @ sizes - 1
        a = (sq_distance_sums * membership).sum(axis=1) / np.maximum(n_other_members, 1)
        b = np.where(membership, np.inf, sq_distance_sums / sizes).min(axis=1)
        assert_allclose(
            run.silhouette, np.mean((n_other_members > 0) * (b - a) / np.maximum(a, b))
        )


def test_bootstrap_standard_errors_match_robust_standard_errors(spark, data_dir):
    dataset = usable(inputs.REGRESSION, data_dir)
    bootstrap_df = supervised.regression_bootstrap_job(spark, data_dir)
    result = collect_columns(bootstrap_df, "resample", "feature_index")
    n_rows = len(dataset.x)
    x_pinv = np.linalg.pinv(dataset.x)
    robust_se = np.linalg.norm(
        x_pinv * (dataset.label - dataset.x @ (x_pinv @ dataset.label)), axis=1
    )
    assert_allclose(result.std_error[:8], robust_se, rtol=0.3)
    assert (
        abs(result.weight.reshape(100, 8).mean(axis=0) - x_pinv @ dataset.label)
        < robust_se
    ).all()
    assert_allclose(result.n_drawn, n_rows, atol=6 * n_rows**0.5)
    assert_allclose(result.n_distinct, (1 - 1 / np.e) * n_rows, atol=3 * n_rows**0.5)
