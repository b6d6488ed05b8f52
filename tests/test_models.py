"""Model tests on small inputs: brute-force comparisons, both execution plans, and save/load."""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.errors import PySparkException
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F

from tallframe.linalg.keyed import KeyedVectors, LocalVectors, DistributedVectors
from tallframe.models import item_tree, metrics, recommendation, softmax
from tallframe.models.bayes import NaiveBayes
from tallframe.models.factorization import AlternatingLeastSquares, FactorModel
from tallframe.models.isotonic import IsotonicRegression
from tallframe.models.itemsets import frequent_itemsets
from tallframe.models.kmeans import Centres, KMeans, first_distinct_points
from tallframe.models.linear import (
    LinearModel,
    LinearRegression,
    LinearSvm,
    LogisticRegression,
)
from tallframe.models.rules import association_rules, suggestions
from tallframe.models.topics import LatentDirichletAllocation
from tallframe.models.tree import DecisionTree
from tallframe.models.vocabulary import Vocabulary
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_columns,
    make_dataframe,
    override_limits,
)

SPARSE_SCHEMA = "line_id long, label double, indices array<int>, entries array<double>"
RATING_SCHEMA = "user_id long, item_id long, rating double"


def make_dense_points(spark, x, y=None):
    labels = np.zeros(len(x)) if y is None else np.asarray(y, float)
    rows = zip(itertools.count(), labels, np.asarray(x, float))
    return make_dataframe(
        spark, rows, "line_id long, label double, features array<double>"
    )


def make_sparse_points(spark, x, y=None, stride=1):
    labels = np.zeros(len(x)) if y is None else np.asarray(y, float)
    rows = (
        (line_id, label, (np.flatnonzero(row) * stride).tolist(), row[row != 0])
        for line_id, (row, label) in enumerate(zip(np.asarray(x, float), labels))
    )
    return make_dataframe(spark, rows, SPARSE_SCHEMA)


def collect_vectors(vectors: KeyedVectors) -> np.ndarray:
    return np.stack(collect_columns(vectors.to_frame(), "id").vector)


@pytest.fixture(scope="module")
def two_classes():
    """Return sparse features and noisy binary labels. Some feature vectors are all zeros."""
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (60, 5)) * (rng.random((60, 5)) < 0.4)
    return x, (x @ [2, -1, 1, 0, 3] + rng.normal(0, 0.3, 60) > 0).astype(float)


@pytest.mark.parametrize(
    ("learner", "loss"),
    [
        (LinearRegression(steps=4), "squared"),
        (LogisticRegression(steps=4, batch_fraction=1.0), "logistic"),
        (LinearSvm(steps=4), "hinge"),
    ],
)
def test_gradient_descent_with_large_indices(
    spark, tmp_path, two_classes, either_plan, learner, loss
):
    points = make_sparse_points(spark, *two_classes, stride=500_000_000)
    model = learner.fit(points).save_and_reload(spark, str(tmp_path / "model"))
    expected = two_classes[0] @ brute_force.gradient_descent(
        *two_classes, loss, learner.penalty, steps=4
    )
    assert_allclose(
        collect_columns(model.with_margin(points), "line_id").margin,
        expected,
        atol=1e-12,
    )
    unseen = make_dataframe(spark, [(1, 0.0, [7], [1.0])], SPARSE_SCHEMA)
    assert model.with_margin(unseen).first().margin == 0


def test_weights_over_broadcast_limit_stay_distributed(spark, two_classes, tight):
    model = LinearSvm(steps=1).fit(make_sparse_points(spark, *two_classes))
    assert isinstance(model.weights, DistributedVectors)


def test_linear_svm_matches_mllib(spark, two_classes):
    labeled_points = [LabeledPoint(label, row) for row, label in zip(*two_classes)]
    expected = SVMWithSGD.train(
        spark.sparkContext.parallelize(labeled_points, 1), 15
    ).weights.toArray()
    model = LinearSvm(steps=15).fit(make_dense_points(spark, *two_classes))
    assert_allclose(collect_vectors(model.weights)[:, 0], expected)


def test_dense_regression_early_stopping_matches_reference(spark):
    x = np.random.default_rng(1).normal(size=(80, 3))
    weights = collect_vectors(
        LinearRegression().fit(make_dense_points(spark, x, x @ [1, 2, 3])).weights
    )[:, 0]
    assert_allclose(weights, brute_force.gradient_descent(x, x @ [1, 2, 3], "squared"))
    assert 1e-6 < np.abs(weights - [1, 2, 3]).max() < 0.05


def test_mini_batches_depend_on_seed_not_partitioning(spark, two_classes):
    def fit_weights(num_partitions, seed):
        points = make_sparse_points(spark, *two_classes).repartition(num_partitions)
        return collect_vectors(
            LogisticRegression(steps=3, seed=seed).fit(points).weights
        )

    assert_allclose(fit_weights(1, seed=0), fit_weights(5, seed=0))
    assert not np.allclose(fit_weights(1, seed=0), fit_weights(1, seed=1))


def test_classifiers_reject_invalid_labels(spark):
    with pytest.raises(PySparkException, match="labels must be 0 or 1"):
        LinearSvm().fit(make_sparse_points(spark, [[1.0]], [-1]))
    with pytest.raises(ValueError, match="labels must be whole numbers"):
        DecisionTree().fit(make_sparse_points(spark, [[1.0]], [2]))


def test_load_rejects_mismatched_model_type(spark, tmp_path):
    Centres(np.eye(2)).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="holds a Centres"):
        LinearModel.load(spark, str(tmp_path))


def test_naive_bayes_preserves_labels_and_breaks_ties_by_lowest_label(
    spark, tmp_path, either_plan
):
    points = make_dense_points(
        spark, np.vstack([np.eye(3), 2 * np.eye(3)]), [7, 3, 40] * 2
    )
    model = NaiveBayes().fit(points).save_and_reload(spark, str(tmp_path / "model"))
    assert_allclose(np.exp(model.offsets), 1 / 3)
    assert_allclose(
        np.exp(collect_vectors(model.weights).T), np.eye(3)[[1, 0, 2]] / 2 + 1 / 6
    )
    test_points = make_dense_points(spark, [[0, 0, 5], [0, 0, 0]], [40, 99])
    actual = model.transform(test_points).select("prediction", F.isnull("log_loss"))
    assert_rows_equal(actual, [(40, False), (3, True)])
    with pytest.raises(ValueError, match="not negative"):
        NaiveBayes().fit(make_dense_points(spark, [[-1.0]]))


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_softmax_solvers_converge_to_minimum_loss(spark, solver):
    classes = np.arange(150) % 3
    x = np.random.default_rng(2).normal(np.eye(3, 4)[classes]) * [1, 1, 50, 0]
    points = make_dense_points(spark, x, 10 * classes - 5)
    scored = (
        softmax.MultinomialLogisticRegression(solver=solver)
        .fit(points)
        .transform(points)
    )
    min_loss = brute_force.min_log_loss(x, classes)
    assert scored.agg(F.avg("log_loss")).first()[0] == pytest.approx(min_loss, abs=1e-4)


def test_softmax_regression_converges_with_extreme_outlier(spark):
    x = np.array([*([n % 3, n, 1] for n in range(12)), [1e6, 1, 1]])
    points = make_dense_points(spark, x, np.arange(13) % 3)
    learner = softmax.MultinomialLogisticRegression(iterations=25, solver="newton")
    scored = learner.fit(points).transform(points)
    min_loss = brute_force.min_log_loss(x, np.arange(13) % 3)
    assert scored.agg(F.avg("log_loss")).first()[0] < min_loss + 1e-3


def test_tree_separates_implicit_zeros_from_positive_and_negative_values(
    spark, tmp_path, either_plan
):
    x = np.array([[-2.0], [-0.001], [0.0], [0.0], [0.001], [3.0]])
    points = make_sparse_points(
        spark, np.hstack([0 * x, x]), [0, 0, 1, 1, 2, 2], stride=2**31 - 2
    )
    model = (
        DecisionTree(classes=3, bins=4)
        .fit(points)
        .save_and_reload(spark, str(tmp_path / "m"))
    )
    predictions = collect_columns(model.transform(points), "line_id").prediction
    assert_array_equal(predictions, [0, 0, 1, 1, 2, 2])
    assert model.rules().splitlines()[::2] == [
        "if feature 2147483647 <= -0.001:",
        "else:",
        "    predict 1 (training lines per class: [0, 2, 0])",
        "    predict 2 (training lines per class: [0, 0, 2])",
    ]


def test_tree_splits_categorical_feature_into_subsets(spark):
    categories = np.arange(40) % 4
    points = make_sparse_points(spark, categories[:, None], categories % 2)
    model = DecisionTree(depth=1, categorical={0: 4}).fit(points)
    assert model.nodes[1].categories == [1, 3]
    assert model.transform(points).agg(metrics.error_rate()).first()[0] == 0
    with pytest.raises(PySparkException, match="no category"):
        DecisionTree(categorical={0: 3}).fit(points)


def test_tree_skips_zero_gain_splits(spark):
    model = DecisionTree().fit(
        make_sparse_points(spark, [[1], [1], [2], [2]], [0, 1, 0, 1])
    )
    assert model.rules() == "predict 0 (training lines per class: [2, 2])\n"


ISOTONIC_SHAPES = {
    "noisy": lambda x, noise: x / 50 + noise,
    "rising": lambda x, noise: x**2,
    "falling": lambda x, noise: -x,
    "late drop": lambda x, noise: np.where(x < x.max(), x, -9000),
    "saw": lambda x, noise: x % 170 + x / 10,
}


@pytest.mark.parametrize("shape", ISOTONIC_SHAPES)
def test_isotonic_fit_is_exact_across_range_partitions(spark, shape):
    rng = np.random.default_rng(3)
    x = np.r_[np.arange(600.0), [250.0] * 300]
    w = rng.uniform(0.5, 2, 900)
    y = ISOTONIC_SHAPES[shape](x, rng.normal(size=900))
    with override_limits(spark, task_rows=150):
        points = make_dataframe(
            spark, zip(x, y, w), "feature double, label double, weight double"
        )
        knots = collect_columns(IsotonicRegression().fit(points).knots, "boundary")
    features, expected = brute_force.isotonic(x, y, w)
    assert_allclose(
        np.interp(features, knots.boundary, knots.fitted), expected, atol=1e-9
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_isotonic_predictions_interpolate_and_clamp(spark, tmp_path, either_plan, sign):
    points = spark.range(40).selectExpr(
        "1D * id AS feature", f"{sign}D * id * id AS label"
    )
    fitted = IsotonicRegression(increasing=sign > 0).fit(points)
    model = fitted.save_and_reload(spark, str(tmp_path / "model"))
    cases = {-5.0: 0, 0.0: 0, 2.0: 4, 2.25: 5.25, 39.0: 1521, 1e9: 1521}
    test_points = make_dataframe(spark, zip([*cases] * 10 + [None]), "feature double")
    expected = [(x, sign * y) for x, y in cases.items()] * 10 + [(None, None)]
    assert_rows_equal(model.transform(test_points), expected)


def test_kmeans_finds_two_clusters_regardless_of_partitioning(spark, tmp_path):
    points = make_dense_points(spark, np.outer([9.2, 0, 9, 0.1, 9.1, 0.2], np.ones(3)))
    model = (
        KMeans(clusters=2).fit(points).save_and_reload(spark, str(tmp_path / "model"))
    )
    assert_allclose(model.coordinates, [[0.1] * 3, [9.1] * 3])
    assert model.cost(points) == pytest.approx(0.12)
    assert_allclose(*(KMeans().fit(points.repartition(n)).coordinates for n in (1, 3)))


def test_centroid_count_never_exceeds_distinct_point_count(spark):
    points = make_dense_points(spark, [[0.0]] * 9 + [[-0.0], [-1.0], [0.0]])
    assert KMeans().fit(points).coordinates.tolist() == [[-1], [0]]
    assert first_distinct_points(points, 4).coordinates.tolist() == [[0], [-1]]


@pytest.fixture(scope="module")
def two_themes(spark):
    """Return documents from two topics (terms 0-2 or terms 3-5). The last document is empty."""
    topic_mask = np.kron(np.eye(2), np.ones(3))[np.arange(12) % 2]
    return make_sparse_points(
        spark, np.vstack([np.random.default_rng(4).poisson(40 * topic_mask), [0] * 6])
    )


def test_lda_separates_two_topics(spark, tmp_path, two_themes, either_plan):
    fitted = LatentDirichletAllocation(topics=2, iterations=4).fit(two_themes)
    model = fitted.save_and_reload(spark, str(tmp_path / "model"))
    ranked = model.ranked_terms(vocabulary_size=7)
    terms = collect_columns(ranked, "topic", "term_rank").term.reshape(2, 7)
    assert sorted(map(sorted, terms[:, :3].tolist())) == [[0, 1, 2], [3, 4, 5]]
    assert terms[:, -1].tolist() == [6, 6]
    mixtures = collect_columns(
        model.transform(two_themes), "line_id", "topic"
    ).weight.reshape(12, 2)
    assert_allclose(mixtures.sum(axis=1), 1)
    assert mixtures.max(axis=1).min() > 0.9


def test_lda_resumes_from_checkpoint(tmp_path, two_themes):
    learner = LatentDirichletAllocation(topics=2, iterations=4, checkpoint_interval=2)
    replace(learner, iterations=3).fit(two_themes, checkpoint_path=str(tmp_path))
    # Use a different seed to verify that resuming does not reinitialize the model.
    resumed = replace(learner, seed=9).fit(two_themes, checkpoint_path=str(tmp_path))
    assert_allclose(
        collect_vectors(resumed.counts), collect_vectors(learner.fit(two_themes).counts)
    )


def test_vocabulary_ignores_blank_and_null_documents(spark, either_plan):
    texts = ["b a b", "b\tc", "a B", "d", " ", None]
    documents = make_dataframe(spark, enumerate(texts), "doc_id long, text string")
    vocabulary = Vocabulary.of(documents, "text", min_share=0.5)
    assert_rows_equal(vocabulary.table, [("a", 0), ("b", 1)])
    expected = [(0, [0, 1], [1, 2]), (1, [1], [1]), (2, [0], [1])]
    assert_rows_equal(vocabulary.count_terms(documents, "doc_id", "text"), expected)


@pytest.fixture(scope="module")
def ratings():
    """Return skewed ratings with duplicate user-item pairs.

    Item 0 has half of all ratings, and two user IDs share the same lower 32 bits.
    """
    rng = np.random.default_rng(5)
    users = rng.choice([1, 2, 3, 4, 5, 6, 2**32 + 1], 60)
    items = rng.integers(1, 9, 60) * (np.arange(60) % 2)
    return [*zip(users, items, rng.integers(1, 6, 60).astype(float)), (7, 9, 3.0)]


def test_als_user_factors_are_optimal_for_final_item_factors(spark, tmp_path, ratings):
    df = make_dataframe(spark, ratings, RATING_SCHEMA)
    fitted = AlternatingLeastSquares(rank=3, iterations=2).fit(df)
    model = fitted.save_and_reload(spark, str(tmp_path / "model"))
    user_ids, item_ids, values = map(np.array, zip(*ratings))
    user_factors = model.users.finder()(user_ids)
    item_factors = model.items.finder()(item_ids)
    predictions = (user_factors * item_factors).sum(axis=1)
    gradients = (predictions - values)[:, None] * item_factors + 0.01 * user_factors
    assert_allclose(
        [gradients[user_ids == user].sum(axis=0) for user in set(user_ids)],
        0,
        atol=1e-9,
    )

    unseen = make_dataframe(spark, [(1, 99, 1.0), (None, 0, 1.0)], RATING_SCHEMA)
    assert_rows_equal(
        model.transform(df.union(unseen)), zip(user_ids, item_ids, values, predictions)
    )


@pytest.mark.parametrize("broadcast_values", [2, 4_000_000])
def test_sharding_hot_items_and_users_preserves_predictions(
    spark, ratings, broadcast_values
):
    df = make_dataframe(spark, ratings, RATING_SCHEMA)
    learner = AlternatingLeastSquares(3, iterations=2)
    expected = learner.fit(df).transform(df).collect()
    with override_limits(spark, task_rows=32, broadcast_values=broadcast_values):
        assert_rows_equal(learner.fit(df).transform(df), expected)


@pytest.mark.parametrize("task_rows", [12, 60, 2_000_000])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, task_rows):
    monkeypatch.setattr(item_tree, "LEAF_ITEMS", 3)
    rng = np.random.default_rng(6)
    users = rng.integers(-3, 4, (30, 3)).astype(float)
    items = rng.integers(-3, 4, (90, 3)) * rng.choice([0.25, 1, 4], (90, 1))
    rated = rng.random((30, 90)) < 0.3
    users[0], rated[1], rated[2, 2:], rated[3] = 0, True, True, False

    scores = np.where(rated, -np.inf, users @ items.T)
    top_k = np.argsort(-scores, kind="stable")[:, :5]
    expected = [
        (user, rank + 1, item, scores[user, item])
        for (user, rank), item in np.ndenumerate(top_k)
        if not rated[user, item]
    ]
    model = FactorModel(
        *(LocalVectors(spark, np.arange(len(v)), v) for v in (users, items))
    )
    with override_limits(spark, task_rows):
        rated_pairs = make_dataframe(
            spark, zip(*np.nonzero(rated)), "user_id long, item_id long"
        )
        assert_rows_equal(recommendation.recommend(model, rated_pairs, 5), expected)


@pytest.mark.parametrize("broadcast_values", [2, 500, 4_000_000])
def test_frequent_itemsets_match_brute_force_counts(spark, broadcast_values):
    rng = np.random.default_rng(7)
    baskets = [
        rng.choice(list("aAbcdé"), rng.integers(0, 8)).tolist() for _ in range(100)
    ]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in itertools.combinations(sorted(set(basket)), size)
    )
    assert 7 in subset_counts.values()
    df = make_dataframe(spark, zip([*baskets, None]), "basket array<string>")
    with override_limits(spark, 2_000_000, broadcast_values):
        actual = frequent_itemsets(df, min_support=0.07)
    assert_rows_equal(
        actual,
        [(subset, count) for subset, count in subset_counts.items() if count >= 7],
    )


def test_suggestions_exclude_items_already_in_basket(spark, either_plan):
    transactions = [*["abc"] * 8, "ab", "a", "d"]
    baskets = make_dataframe(
        spark, enumerate(map(list, transactions)), "line_id long, basket array<string>"
    )
    rules = association_rules(
        frequent_itemsets(baskets, 0.5), len(transactions), min_confidence=0.8
    )
    expected = [
        (8, "c", 3, 8 / 9, 11 / 9),
        (9, "b", 1, 0.9, 1.1),
        (9, "c", 1, 0.8, 1.1),
    ]
    assert_rows_equal(suggestions(baskets, rules), expected)


def test_metrics_and_confusion_matrix(spark):
    scored = make_dataframe(
        spark, [(0, 0), (0, 0), (0, 1), (1, 1)], "label int, prediction int"
    )
    metrics_df = scored.agg(metrics.mse(), metrics.rmse(), metrics.micro_precision())
    assert_rows_equal(metrics_df, [(0.25, 0.5, 0.75)])
    cells = [(0, 0, 2, 3), (0, 1, 1, 3), (1, 0, 0, 1), (1, 1, 1, 1)]
    assert_rows_equal(
        metrics.confusion_matrix(scored), [(*cell, 0.75, 0.25) for cell in cells]
    )
