"""Unsupervised jobs: clustering, topic modelling, matrix factorization and itemset mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import empty_on_insufficient_data
from tallframe.functions.text import format_array
from tallframe.jobs.output import JobOutput
from tallframe.models import metrics
from tallframe.models.factorization import AlternatingLeastSquares
from tallframe.models.itemsets import cached_baskets, frequent_itemsets
from tallframe.models.kmeans import KMeans
from tallframe.models.rules import association_rules, suggestions
from tallframe.models.topics import LatentDirichletAllocation, to_sparse_documents
from tallframe.sources.formats import Baskets, DenseVectors, Ratings
from tallframe.sources.lines import read_lines
from tallframe.storage import materialize


@empty_on_insufficient_data(
    "cluster_id int, centre array<double>, n_points long, cost double, "
    "total_cost double, total_points long"
)
def kmeans(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    line_format: DenseVectors = DenseVectors(),
    learner: KMeans = KMeans(),
) -> DataFrame:
    """Cluster numeric lines with k-means and report the centroids with their squared errors."""
    output = JobOutput(spark, output_path, model_path)
    points = output.ingest(input_path, line_format).rows
    model = output.keep(learner.fit(points))

    clusters = materialize(model.summarize(points))
    coordinates = (
        F.col("centre")[j].alias(f"x{j}") for j in range(model.coordinates.shape[1])
    )
    output.report(
        "centres", clusters.select("cluster_id", "n_points", "cost", *coordinates)
    )
    cost, count = clusters.agg(F.sum("cost"), F.sum("n_points")).first()
    output.summarize(total_cost=cost, total_points=count)
    totals = {"total_cost": F.lit(cost), "total_points": F.lit(count).cast("long")}
    return clusters.withColumns(totals)


@empty_on_insufficient_data(
    "topic int, term int, term_total double, expected_count double, probability double, "
    "term_rank int"
)
def topics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    line_format: DenseVectors = DenseVectors(delimiter=" ", non_negative=True),
    learner: LatentDirichletAllocation = LatentDirichletAllocation(),
    top_terms: int = 4,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Fit LDA to term count vectors and report topic terms and per-document topic mixtures."""
    output = JobOutput(spark, output_path)
    lines = output.ingest(input_path, line_format)
    documents = to_sparse_documents(lines.rows)
    model = learner.fit(documents, checkpoint_path=checkpoint_path)

    ranked_terms = model.ranked_terms(lines.line_format.width)
    terms = materialize(ranked_terms.withColumn("term", F.col("term").cast("int")))
    output.report("terms", terms)
    output.report("top_terms", terms.filter(F.col("term_rank") <= top_terms))
    output.report("mixtures", model.numbered_mixtures(documents))
    output.summarize(vocabulary_size=lines.line_format.width, topics=learner.topics)
    return terms


@empty_on_insufficient_data(
    "line_id long, user_id long, item_id long, rating double, prediction double, mse double"
)
def factorization(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    learner: AlternatingLeastSquares = AlternatingLeastSquares(),
) -> DataFrame:
    """Fit an ALS model to ``user,item,rating`` lines and report MSE on the observed ratings."""
    output = JobOutput(spark, output_path, model_path)
    ratings = output.ingest(input_path, Ratings()).rows
    model = output.keep(learner.fit(ratings))
    return output.evaluate(
        materialize(model.transform(ratings)), mse=metrics.mse(label="rating")
    )


def itemsets(
    spark: SparkSession, input_path: str, output_path: str, min_support: float = 0.2
) -> DataFrame:
    """Mine frequent itemsets from space-separated baskets and write each as ``[a,b], freq``."""
    output = JobOutput(spark, output_path)
    itemsets_df = frequent_itemsets(
        Baskets().usable(read_lines(spark, input_path)), min_support
    )
    itemsets_df.select(F.concat_ws(", ", format_array("items"), "freq")).write.text(
        output.path("itemsets")
    )
    output.summarize(frequent_itemsets=itemsets_df.count())
    return itemsets_df


@empty_on_insufficient_data(
    "line_id long, item string, n_rules long, confidence double, lift double"
)
def rules(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_support: float = 0.2,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine and write association rules, and recommend items not already in each basket."""
    output = JobOutput(spark, output_path)
    baskets = output.ingest(input_path, Baskets()).rows
    with cached_baskets(baskets) as cached:
        itemsets_df = frequent_itemsets(cached, min_support)
        rules_df = materialize(
            association_rules(itemsets_df, cached.count, min_confidence)
        )
        output.report(
            "rules", rules_df.withColumn("antecedent", F.array_join("antecedent", " "))
        )
        suggestions_df = materialize(suggestions(cached.rows, rules_df))
    output.report("suggestions", suggestions_df)
    output.summarize(rules=rules_df.count())
    return suggestions_df
