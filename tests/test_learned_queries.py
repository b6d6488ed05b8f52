"""Validate named queries with no SQL equivalent using brute force, invariants or holdout metrics."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tallframe.models import metrics
from tallframe.models.factorization import AlternatingLeastSquares
from tallframe.plans import (
    analysis,
    dataflow,
    discovery,
    generation,
    inputs,
    supervised,
)
from tests import brute_force
from tests.support import collect_columns, run_sql


def usable(table: inputs.LineTable, data_dir: str):
    """Load a table's valid lines as parsed by DuckDB, with any vectors stacked in the matrix ``x``."""
    dataset = collect_columns(run_sql(f"FROM {table.usable_sql}", data_dir), "line_id")
    if hasattr(dataset, "indices"):
        dataset.x = brute_force.densify(dataset.indices, dataset.entries)
    elif hasattr(dataset, "features"):
        dataset.x = np.stack(dataset.features)
    dataset.trains = brute_force.trains(dataset.line_id)
    return dataset


@pytest.fixture(scope="module")
def binary(data_dir):
    return usable(inputs.SPARSE_BINARY, data_dir)


@pytest.fixture(scope="module")
def svm_margins(binary):
    x = binary.x[binary.trains]
    y = binary.label[binary.trains]
    return binary.x @ brute_force.gradient_descent(x, y, "hinge", penalty=0.01)


@pytest.fixture(scope="module")
def tall(data_dir):
    query = f"FROM dense_rows WHERE {inputs.finite_vector_sql('features', 16)}"
    return np.stack(collect_columns(run_sql(query, data_dir), "row_id").features)


@pytest.fixture(scope="module")
def training_ratings(data_dir):
    query = """SELECT DISTINCT rating_id, user_id, item_id, rating FROM ratings
              WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"""
    return run_sql(query, data_dir).to_pandas()


def test_linear_regression_job(spark, data_dir):
    dataset = usable(inputs.REGRESSION, data_dir)
    result = collect_columns(
        supervised.linear_regression_job(spark, data_dir), "line_id"
    )
    expected = dataset.x @ brute_force.gradient_descent(
        dataset.x, dataset.label, "squared"
    )
    assert_array_equal(result.line_id, dataset.line_id)
    assert_allclose(result.prediction, expected, atol=1e-10)
    assert_allclose(result.rmse, np.sqrt(np.mean((expected - dataset.label) ** 2)))


def test_logistic_regression_job(spark, data_dir, binary):
    result = collect_columns(
        supervised.logistic_regression_job(spark, data_dir), "line_id"
    )
    weights = brute_force.gradient_descent(
        binary.x[binary.trains], binary.label[binary.trains], "logistic"
    )
    full_batch_probabilities = brute_force.sigmoid(binary.x[~binary.trains] @ weights)
    assert_array_equal(result.line_id, binary.line_id[~binary.trains])
    assert np.abs(result.probability - full_batch_probabilities).mean() < 0.02
    assert_array_equal(result.prediction, result.probability > 0.5)
    assert_allclose(result.micro_precision, np.mean(result.prediction == result.label))


def test_svm_roc_job(spark, data_dir, binary, svm_margins):
    result = collect_columns(supervised.svm_roc_job(spark, data_dir), "line_id")
    assert_allclose(result.margin, svm_margins[~binary.trains], atol=1e-10)
    margins = result.margin.round(9)
    is_positive = result.label == 1
    predicted_positive = margins >= margins[:, None]
    assert_allclose(
        result.true_positive_rate, predicted_positive[:, is_positive].mean(axis=1)
    )
    assert_allclose(
        result.false_positive_rate, predicted_positive[:, ~is_positive].mean(axis=1)
    )
    assert_allclose(
        result.flagged_precision,
        predicted_positive[:, is_positive].sum(1) / predicted_positive.sum(1),
    )
    pairwise_signs = np.sign(margins[is_positive, None] - margins[~is_positive])
    assert_allclose(result.roc_auc, (pairwise_signs.mean() + 1) / 2)


def test_linear_svm_job(spark, data_dir, binary, svm_margins):
    result = collect_columns(supervised.linear_svm_job(spark, data_dir), "line_id")
    expected = svm_margins[~binary.trains]
    assert_allclose(result.margin, expected, atol=1e-10)
    assert_allclose(
        result.accuracy, np.mean((expected > 0) == binary.label[~binary.trains])
    )


def test_svm_isotonic_calibration(spark, data_dir, binary, svm_margins):
    result = collect_columns(
        supervised.svm_isotonic_calibration(spark, data_dir), "line_id"
    )
    margins = svm_margins.round(13)
    curve = brute_force.isotonic(margins[binary.trains], binary.label[binary.trains])
    expected = np.interp(margins[~binary.trains], *curve)
    assert_allclose(result.probability, expected, atol=1e-7)
    assert_allclose(result.mse, np.mean((expected - result.label) ** 2))
    assert (np.diff(result.probability[np.argsort(result.margin)]) >= 0).all()


def test_classifier_comparison(spark, data_dir, binary, svm_margins):
    result = supervised.classifier_comparison(spark, data_dir).toPandas()
    labels = binary.label[~binary.trains]
    assert len(result) == 12
    assert (
        result.groupby(["model", "label"]).n_lines.transform("sum") == result.n_label
    ).all()
    assert result.accuracy.between(0.7, 0.95).all()
    assert_allclose(result.error_rate, 1 - result.accuracy)
    svm_confusion_counts = (
        result[result.model == "svm"].set_index(["label", "prediction"]).n_lines
    )
    assert svm_confusion_counts.to_dict() == Counter(
        zip(labels, svm_margins[~binary.trains] > 0)
    )


def test_multiclass_logistic_regression(spark, data_dir):
    dataset = usable(inputs.CLASSES, data_dir)
    result = collect_columns(
        supervised.multiclass_logistic_regression(spark, data_dir), "line_id"
    )
    class_indices = np.unique(dataset.label[dataset.trains], return_inverse=True)[1]
    min_loss = brute_force.min_log_loss(dataset.x[dataset.trains], class_indices)
    assert_array_equal(result.is_train, dataset.trains)
    assert result.log_loss[dataset.trains].mean() - min_loss < 0.01
    is_confident = result.log_loss < np.log(2)
    assert_array_equal(result.prediction[is_confident], dataset.label[is_confident])


def test_decision_tree_job(spark, data_dir, binary):
    result = (
        supervised.decision_tree_job(spark, data_dir).toPandas().sort_values("line_id")
    )
    is_train = brute_force.trains(binary.line_id, 0.7)
    is_misclassified = result.prediction != result.label
    unbinned_error = (
        brute_force.tree_errors(binary.x[is_train], binary.label[is_train], 5)
        / is_train.sum()
    )
    assert_array_equal(result.is_train, is_train)
    assert abs(is_misclassified[is_train].mean() - unbinned_error) < 0.03
    assert_allclose(result.test_error, is_misclassified[~is_train].mean())
    majority_labels = result[is_train].groupby("leaf_id").label.mean() > 0.5
    assert len(majority_labels) <= 32
    assert_array_equal(result.prediction, result.leaf_id.map(majority_labels))


def test_decision_tree_rules(spark, data_dir, binary):
    nodes = supervised.decision_tree_rules(spark, data_dir).collect()
    node_masks = {1: np.ones(len(binary.x), bool)}
    error_count = 0
    for node in sorted(nodes):
        mask = node_masks.pop(node.node_id)
        assert (node.n_lines, node.n_positive) == (mask.sum(), binary.label[mask].sum())
        assert node.prediction == (2 * node.n_positive > node.n_lines)
        if node.feature_index is None:
            error_count += min(node.n_positive, node.n_lines - node.n_positive)
            continue
        is_left = binary.x[:, node.feature_index - 1] <= node.threshold
        assert (
            binary.label[mask & is_left].mean() != binary.label[mask & ~is_left].mean()
        )
        node_masks |= {
            2 * node.node_id: mask & is_left,
            2 * node.node_id + 1: mask & ~is_left,
        }
    assert not node_masks
    assert abs(
        error_count - brute_force.tree_errors(binary.x, binary.label, 5)
    ) < 0.03 * len(binary.x)


def test_isotonic_regression_job(spark, data_dir):
    dataset = usable(inputs.RESPONSES, data_dir)
    result = collect_columns(
        supervised.isotonic_regression_job(spark, data_dir), "line_id"
    )
    curve = brute_force.isotonic(
        dataset.feature[dataset.trains], dataset.label[dataset.trains]
    )
    expected = np.interp(dataset.feature[~dataset.trains], *curve)
    assert_allclose(result.prediction, expected, atol=1e-10)
    assert_allclose(
        result.mse, np.mean((expected - dataset.label[~dataset.trains]) ** 2)
    )


def test_isotonic_fitted_curve(spark, data_dir):
    dataset = usable(inputs.RESPONSES, data_dir)
    result = collect_columns(
        supervised.isotonic_fitted_curve(spark, data_dir), "feature"
    )
    features, fitted = brute_force.isotonic(dataset.feature, dataset.label)
    assert_array_equal(result.feature, features)
    assert_allclose(result.fitted, fitted, atol=1e-10)
    assert_allclose(result.n_points @ result.mean_label, dataset.label.sum())


def test_kmeans_job(spark, data_dir):
    x = usable(inputs.VECTORS, data_dir).x
    result = collect_columns(discovery.kmeans_job(spark, data_dir), "cluster_id")
    centres = np.stack(result.centre)
    distances = ((x[:, None] - centres) ** 2).sum(axis=2)
    assignments = distances.argmin(axis=1)
    assert centres.tolist() == sorted(centres.tolist())
    assert_array_equal(result.n_points, np.bincount(assignments, minlength=4))
    assert_allclose(result.cost, np.bincount(assignments, distances.min(axis=1)))
    assert_allclose(
        centres, [x[assignments == n].mean(axis=0) for n in range(4)], atol=1e-3
    )
    assert_allclose(result.total_cost, result.cost.sum())
    assert result.cost.sum() < 0.7 * len(x) * x.var(axis=0).sum()


def test_pca_kmeans_clusters(spark, data_dir):
    x = usable(inputs.VECTORS, data_dir).x
    result = collect_columns(discovery.pca_kmeans_clusters(spark, data_dir), "line_id")
    scores = (x - x.mean(axis=0)) @ brute_force.principal_directions(x, 3).T
    assert_allclose(
        np.column_stack([result.pc1, result.pc2, result.pc3]), scores, atol=1e-9
    )
    centres = np.array(
        [scores[result.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    assignments = ((scores[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (np.diff(centres[:, 0]) > 0).all()
    assert np.mean(assignments == result.cluster_id) > 0.99
    assert ((scores - centres[result.cluster_id]) ** 2).sum() < 0.7 * (scores**2).sum()


def assert_topics_beat_baseline(
    counts: np.ndarray, expected_counts: np.ndarray, ranks: np.ndarray
):
    assert_allclose(expected_counts.sum(axis=0), counts.sum(axis=0))
    assert_array_equal(np.argsort(ranks), np.argsort(-expected_counts, kind="stable"))
    topics = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    mixtures = brute_force.fit_topic_mixtures(counts, topics)
    assert brute_force.likelihood_gain(counts, topics, mixtures) > 0.1


def test_lda_topics_job(spark, data_dir):
    counts = usable(inputs.CORPUS, data_dir).x
    result = collect_columns(discovery.lda_topics_job(spark, data_dir), "topic", "term")
    assert_allclose(result.probability.reshape(3, 200).sum(axis=1), 1)
    assert_allclose(result.term_total, np.tile(counts.sum(axis=0), 3))
    topic_matrices = (
        values.reshape(3, 200) for values in (result.expected_count, result.term_rank)
    )
    assert_topics_beat_baseline(counts, *topic_matrices)


def test_lda_document_topics(spark, data_dir):
    counts = usable(inputs.CORPUS, data_dir).x
    result = collect_columns(
        discovery.lda_document_topics(spark, data_dir), "line_id", "topic"
    )
    nonempty_doc_indices = np.flatnonzero(counts.any(axis=1))
    mixtures = result.weight.reshape(-1, 3)
    assert_array_equal(result.doc_index[::3], nonempty_doc_indices)
    assert_allclose(mixtures.sum(axis=1), 1)
    topics = mixtures.T @ counts[nonempty_doc_indices]
    topics /= topics.sum(axis=1, keepdims=True)
    assert (
        brute_force.likelihood_gain(counts[nonempty_doc_indices], topics, mixtures)
        > 0.1
    )


def test_text_topic_terms(spark, data_dir):
    texts = run_sql("SELECT text FROM documents WHERE text IS NOT NULL", data_dir)[
        0
    ].to_pylist()
    bags_of_words = list(
        filter(None, (Counter(re.findall("[^ \t\r\n]+", text)) for text in texts))
    )
    doc_frequency = Counter(word for bag in bags_of_words for word in bag)
    vocabulary = sorted(
        word
        for word in doc_frequency
        if 100 * doc_frequency[word] >= len(bags_of_words)
    )
    counts = np.array([[bag[word] for word in vocabulary] for bag in bags_of_words])

    result = collect_columns(
        discovery.text_topic_terms(spark, data_dir), "topic", "word"
    )
    assert result.word.tolist() == 3 * vocabulary
    assert_array_equal(result.word_total, np.tile(counts.sum(axis=0), 3))
    topic_matrices = (
        values.reshape(3, -1) for values in (result.expected_count, result.word_rank)
    )
    assert_topics_beat_baseline(counts, *topic_matrices)


def test_als_rating_job(spark, data_dir):
    dataset = usable(inputs.RATINGS, data_dir)
    result = collect_columns(discovery.als_rating_job(spark, data_dir), "line_id")
    assert_array_equal(
        [result.user_id, result.item_id], [dataset.user_id, dataset.item_id]
    )
    assert_allclose(result.mse, np.mean((result.prediction - dataset.rating) ** 2))
    assert result.mse[0] < dataset.rating.var() / 10


def test_als_error_is_stable_across_seeds(spark, data_dir):
    ratings_df = inputs.RATINGS.usable(spark, data_dir)
    models = (AlternatingLeastSquares(seed=seed).fit(ratings_df) for seed in (0, 1))
    errors = [
        m.transform(ratings_df).agg(metrics.mse(label="rating")).first()[0]
        for m in models
    ]
    assert max(errors) < 1.25 * min(errors)


def test_als_score_requests(spark, data_dir, training_ratings):
    result = discovery.als_score_requests(spark, data_dir).toPandas()
    requests = run_sql("FROM rating_requests", data_dir).to_pandas()
    has_known_ids = requests.user_id.isin(training_ratings.user_id)
    has_known_ids &= requests.item_id.isin(training_ratings.item_id)
    assert sorted(result.request_id) == sorted(requests.request_id[has_known_ids])
    mean_ratings = training_ratings.groupby(
        ["user_id", "item_id"], as_index=False
    ).rating.mean()
    result = result.merge(mean_ratings, how="left")
    assert_array_equal(result.was_rated, result.rating.notna())
    assert (
        (result.prediction - result.rating) ** 2
    ).mean() < training_ratings.rating.var() / 5


def test_als_top_items(spark, data_dir, training_ratings):
    result = discovery.als_top_items(spark, data_dir).toPandas()
    rated_counts = training_ratings.groupby("user_id").item_id.nunique()
    unrated_counts = training_ratings.item_id.nunique() - rated_counts
    user_groups = result.sort_values("item_rank").groupby("user_id")
    assert (
        user_groups.size().to_dict()
        == unrated_counts[unrated_counts > 0].clip(upper=10).to_dict()
    )
    assert user_groups.prediction.is_monotonic_decreasing.all()
    assert result.merge(training_ratings).empty


def test_row_matrix_job(spark, data_dir, tall):
    result = analysis.row_matrix_job(spark, data_dir).toPandas().sort_values(["i", "j"])
    _, singular_values, vt = np.linalg.svd(tall, full_matrices=False)
    expected = {
        "min": tall.min(axis=0),
        "max": tall.max(axis=0),
        "mean": tall.mean(axis=0),
        "gramian": tall.T @ tall,
        "covariance": np.cov(tall.T),
        "cosine": brute_force.column_cosines(tall)[np.triu_indices(16, 1)],
        "pca": brute_force.principal_directions(tall, 3).T,
        "singular": singular_values[:4],
        "v": brute_force.normalize_signs(vt[:4]).T,
    }
    assert set(result.kind) == set(expected)
    for kind, expected_values in expected.items():
        actual = result.figure[result.kind == kind]
        assert_allclose(actual, expected_values.ravel(), atol=1e-9, err_msg=kind)


def test_pca_projection(spark, data_dir, tall):
    result = collect_columns(analysis.pca_projection(spark, data_dir), "row_id")
    expected = (tall - tall.mean(axis=0)) @ brute_force.principal_directions(tall, 3).T
    assert_allclose(
        np.column_stack([result.pc1, result.pc2, result.pc3]), expected, atol=1e-9
    )


def test_svd_left_vectors(spark, data_dir, tall):
    result = collect_columns(
        analysis.svd_left_vectors(spark, data_dir), "row_id", "component"
    )
    _, singular_values, vt = np.linalg.svd(tall, full_matrices=False)
    expected = tall @ brute_force.normalize_signs(vt[:4]).T / singular_values[:4]
    assert_allclose(result.u.reshape(-1, 4), expected, atol=1e-11)
    assert_allclose(result.singular_value[:4], singular_values[:4])


def test_least_squares_solve(spark, data_dir):
    predicates = (
        inputs.finite_vector_sql(*spec) for spec in (("features", 16), ("targets", 3))
    )
    dataset = collect_columns(
        run_sql(f"FROM dense_rows WHERE {' AND '.join(predicates)}", data_dir), "row_id"
    )
    a = np.stack(dataset.features)
    b = np.stack(dataset.targets)
    expected, _, rank, _ = np.linalg.lstsq(a, b, rcond=1e-6)
    solution_df = analysis.least_squares_solve(spark, data_dir)
    result = collect_columns(solution_df, "feature_index", "target_index")
    assert_allclose(result.coefficient.reshape(16, 3), expected, atol=1e-9)
    assert_allclose(result.rmse[:3], np.sqrt(np.mean((a @ expected - b) ** 2, axis=0)))
    assert set(result.matrix_rank) == {rank}


def test_sampled_column_cosine(spark, data_dir):
    exact = brute_force.column_cosines(usable(inputs.SPARSE, data_dir).x)
    result = collect_columns(
        analysis.sampled_column_cosine(spark, data_dir), "col_a", "col_b"
    )
    estimates = np.full(exact.shape, np.nan)
    estimates[result.col_a - 1, result.col_b - 1] = result.estimate
    within_tolerance = np.abs(estimates - exact) <= 0.2
    assert (result.col_a < result.col_b).all()
    assert within_tolerance[np.triu(exact >= 0.5, 1)].mean() >= 0.99
    assert within_tolerance.sum() >= 0.99 * len(result.estimate)


def test_fractional_exact_and_bootstrap_sampling(spark, data_dir):
    requests = set(zip(*run_sql("FROM rating_requests", data_dir).to_pydict().values()))
    fractional_sample = dataflow.sample_fraction(spark, data_dir).collect()
    assert set(fractional_sample) <= requests
    assert abs(len(fractional_sample) - len(requests) / 10) < 1.5 * len(requests) ** 0.5

    exact_sample = dataflow.sample_exact(spark, data_dir).collect()
    assert sorted(row.draw for row in exact_sample) == [1, 2, 3, 4]
    assert {row[1:] for row in exact_sample} <= requests

    bootstrap_sample = dataflow.bootstrap_sample(spark, data_dir).collect()
    distinct_rows = {row[1:] for row in bootstrap_sample}
    assert len(bootstrap_sample) == len(requests) and distinct_rows <= requests
    assert len(distinct_rows) / len(requests) == pytest.approx(1 - np.exp(-1), abs=0.05)


def assert_standard_normal(noise: np.ndarray):
    tolerance = 5 / np.sqrt(len(noise))
    assert_allclose(noise.mean(axis=0), 0, atol=tolerance)
    assert_allclose(np.cov(noise.T), np.eye(noise.shape[1]), atol=1.5 * tolerance)


def row_count(table: str, data_dir: str) -> int:
    return run_sql(f"SELECT count(*) FROM {table}", data_dir)[0][0].as_py()


def test_generate_cluster_points(spark, data_dir):
    result = collect_columns(
        generation.generate_cluster_points(spark, data_dir), "row_id"
    )
    centres = np.stack(result.centre)
    assert_array_equal(result.row_id, range(row_count("vector_lines", data_dir)))
    assert_array_equal(result.cluster_id, result.row_id % 5)
    assert_array_equal(centres, centres[result.cluster_id])
    assert len(np.unique(centres)) == 15
    assert_standard_normal(np.stack(result.features) - centres)


def test_generate_linear_points(spark, data_dir):
    result = collect_columns(
        generation.generate_linear_points(spark, data_dir), "row_id"
    )
    x, (weights,) = np.stack(result.features), np.unique(
        np.stack(result.weights), axis=0
    )
    assert len(x) == row_count("regression_lines", data_dir)
    assert np.abs(x).max() <= 1 and np.abs(weights).max() <= 0.5
    assert_standard_normal(
        np.column_stack([x * np.sqrt(3), result.label - x @ weights])
    )


def test_generate_logistic_points(spark, data_dir):
    result = collect_columns(
        generation.generate_logistic_points(spark, data_dir), "row_id"
    )
    assert_array_equal(result.label, np.arange(row_count("sparse_lines", data_dir)) % 2)
    assert_standard_normal(np.stack(result.features) - result.label[:, None])


def test_matrix_generate(spark, data_dir):
    result = generation.matrix_generate(spark, data_dir).toPandas()
    num_rows = row_count("dense_rows", data_dir)
    cell_index = pd.MultiIndex.from_frame(result[["row_idx", "col_idx"]])
    assert cell_index.sort_values().equals(
        pd.MultiIndex.from_product([range(num_rows), range(3)])
    )
    assert (result.filled == 5).all()
    assert_array_equal(result.identity_value, result.row_idx == result.col_idx)
    assert_array_equal(result.stepped, 1 + 2 * result.row_idx)
    assert_array_equal(result.tabulated, result.row_idx + result.col_idx)
    assert result.random_value.between(0, 1, inclusive="left").all()
    assert abs(result.random_value.mean() - 0.5) < num_rows**-0.5
