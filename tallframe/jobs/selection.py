"""Model selection jobs that run a hyperparameter grid search and save the best model."""

from __future__ import annotations

from dataclasses import replace
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData, empty_on_insufficient_data
from tallframe.jobs.classification import load_classification_points
from tallframe.jobs.output import JobOutput
from tallframe.linalg.blocks import RowBlocks
from tallframe.linalg.packing import to_matrix_rows
from tallframe.models import metrics
from tallframe.models.kmeans import INIT_MODES, KMeans, compute_cluster_sums, silhouette
from tallframe.models.tree import DecisionTree
from tallframe.operators.sampling import fold_index
from tallframe.session import run_concurrent_fits
from tallframe.sources.formats import DenseVectors
from tallframe.sources.local import create_local_dataframe

# Metrics are rounded before comparison so that floating-point noise does not break ties.
_DECIMALS = 9

_TREE_SCHEMA = (
    "impurity string, max_depth int, fold int, n_train long, n_test long, "
    "train_error double, test_error double, cv_error double, is_best boolean"
)
_CLUSTER_SCHEMA = (
    "init_mode string, k int, cluster_id int, centre array<double>, n_points long, "
    "total_cost double, silhouette double, is_best boolean"
)


@empty_on_insufficient_data(_TREE_SCHEMA)
def tree_cross_validation(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    impurities: tuple[str, ...] = ("gini", "entropy"),
    depths: tuple[int, ...] = (3, 5),
    folds: int = 3,
    classes: int = 2,
    seed: int = 11,
) -> DataFrame:
    """Tune a decision tree's impurity and depth by cross-validation and save the best model.

    Ties are broken by lowest depth, then by order in ``impurities``. Truncating a deep greedy tree
    is equivalent to fitting a shallower one, so one fit per fold and impurity covers all depths.
    """
    output = JobOutput(spark, output_path, model_path)
    points = load_classification_points(output, input_path, classes)
    points = points.withColumn("fold", fold_index("line_id", folds, seed))
    fold_sizes = dict(points.groupBy("fold").count().collect())
    if len(fold_sizes) < folds:
        raise NotEnoughData("a fold has no lines")
    learner = DecisionTree(depth=max(depths), classes=classes)

    def evaluate_fold(impurity: str, fold: int) -> dict[int, list[float]]:
        is_test = F.col("fold") == fold
        tree = replace(learner, impurity=impurity).fit(points.filter(~is_test))
        errors_by_depth = {}
        for depth, pruned_tree in zip(depths, map(tree.cut_to, depths)):
            test_error_df = pruned_tree.transform(points.filter(is_test)).agg(
                metrics.error_rate()
            )
            errors_by_depth[depth] = [
                pruned_tree.training_error(),
                test_error_df.first()[0],
            ]
        return errors_by_depth

    errors = run_concurrent_fits(
        spark, evaluate_fold, product(impurities, range(folds))
    )
    cv_errors = {
        (impurity, depth): fmean(
            errors[impurity, fold][depth][1] for fold in range(folds)
        )
        for depth, impurity in product(sorted(depths), impurities)
    }
    best_params = min(cv_errors, key=lambda params: round(cv_errors[params], _DECIMALS))
    output.keep(
        replace(learner, impurity=best_params[0], depth=best_params[1]).fit(points)
    )
    output.summarize(
        impurity=best_params[0], depth=best_params[1], cv_error=cv_errors[best_params]
    )

    rows = []
    for (impurity, depth), fold in product(cv_errors, range(folds)):
        counts = sum(fold_sizes.values()) - fold_sizes[fold], fold_sizes[fold]
        cv_result = cv_errors[impurity, depth], (impurity, depth) == best_params
        rows.append(
            (impurity, depth, fold, *counts, *errors[impurity, fold][depth], *cv_result)
        )
    report_df = create_local_dataframe(spark, rows, _TREE_SCHEMA).coalesce(1)
    output.report("folds", report_df)
    return report_df


@empty_on_insufficient_data(_CLUSTER_SCHEMA)
def kmeans_selection(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    line_format: DenseVectors = DenseVectors(),
    cluster_counts: tuple[int, ...] = (2, 3, 4, 5, 6),
    starts: tuple[str, ...] = INIT_MODES,
    seed: int = 0,
) -> DataFrame:
    """Select k and the initialization mode by silhouette score and save the best model.

    Ties are broken by fewest clusters, then by order in ``starts``.
    """
    output = JobOutput(spark, output_path, model_path)
    with RowBlocks(
        to_matrix_rows(output.ingest(input_path, line_format).rows, "line_id")
    ) as blocks:

        def fit_and_evaluate(k: int, init_mode: str) -> tuple:
            model = KMeans(k, seed=seed, start=init_mode).fit_blocks(blocks)
            return (
                model,
                compute_cluster_sums(blocks, model.coordinates),
                silhouette(blocks, model),
            )

        runs = run_concurrent_fits(
            spark, fit_and_evaluate, product(sorted(cluster_counts), starts)
        )

    scores = {
        run: round(score, _DECIMALS)
        for run, (*_, score) in runs.items()
        if score is not None
    }
    best_params = max(scores, key=scores.get, default=next(iter(runs)))
    output.keep(runs[best_params][0])
    output.summarize(
        clusters=best_params[0], start=best_params[1], silhouette=runs[best_params][2]
    )

    rows = [
        (
            mode,
            k,
            i,
            centre,
            int(sums[i, 0]),
            sums[:, 1].sum(),
            score,
            (k, mode) == best_params,
        )
        for (k, mode), (model, sums, score) in runs.items()
        for i, centre in enumerate(model.coordinates)
    ]
    report_df = create_local_dataframe(spark, rows, _CLUSTER_SCHEMA).coalesce(1)
    output.report("runs", report_df)
    return report_df
