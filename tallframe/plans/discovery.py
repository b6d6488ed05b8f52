"""Queries for clustering, topic modelling, matrix factorization and frequent itemset mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import empty_on_insufficient_data
from tallframe.functions.scalars import constant_array, is_finite
from tallframe.jobs import discovery, selection
from tallframe.linalg.decompositions import PrincipalComponents
from tallframe.linalg.moments import compute_moments
from tallframe.models.factorization import AlternatingLeastSquares
from tallframe.models.itemsets import frequent_itemsets
from tallframe.models.kmeans import KMeans, first_distinct_points
from tallframe.models.recommendation import recommend
from tallframe.models.topics import LatentDirichletAllocation, to_sparse_documents
from tallframe.models.vocabulary import Vocabulary
from tallframe.operators.joins import lookup_join
from tallframe.operators.partitions import spread
from tallframe.plans.inputs import BASKETS, CORPUS, RATINGS, VECTORS
from tallframe.sources.tables import read_table
from tallframe.storage import new_storage_path, materialize


def kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with k=4 and return each cluster's centre, size and squared error."""
    return discovery.kmeans(
        spark, *VECTORS.job_paths(spark, data_dir), VECTORS.line_format
    )


def kmeans_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means silhouette scores for k from 2 to 6 with both initialization methods."""
    paths = VECTORS.job_paths(spark, data_dir)
    return selection.kmeans_selection(spark, *paths, VECTORS.line_format)


@empty_on_insufficient_data(
    "line_id long, cluster_id int, squared_distance double, total_cost double"
)
def kmeans_assign_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments and total cost with the first four distinct points as centres."""
    points = materialize(VECTORS.usable(spark, data_dir))
    centres = first_distinct_points(points, 4)
    assignments = centres.transform(points).drop("features")
    return assignments.withColumn("total_cost", F.lit(centres.cost(points)))


KMEANS_ASSIGN_COST_SQL = f"""
WITH points AS {VECTORS.usable_sql},
centres AS (
    SELECT features AS centre, min(line_id) AS first_line FROM points
    GROUP BY features ORDER BY first_line LIMIT 4
),
measured AS (
    SELECT line_id, list_transform(all_centres, lambda c:
               list_sum(list_transform(features, lambda x, i: (x - c[i]) * (x - c[i])))) AS d
    FROM (SELECT *, (SELECT list(centre ORDER BY first_line) FROM centres) AS all_centres
          FROM points)
)
SELECT line_id, list_position(d, list_min(d)) - 1 AS cluster_id, list_min(d) AS squared_distance,
       sum(list_min(d)) OVER () AS total_cost
FROM measured
"""


@empty_on_insufficient_data(
    "line_id long, pc1 double, pc2 double, pc3 double, cluster_id int"
)
def pca_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=4) on three principal components, numbering clusters by ascending mean pc1."""
    points = materialize(VECTORS.usable(spark, data_dir))
    moments = compute_moments(points, "features", VECTORS.line_format.width, min_rows=2)
    scores = points.select("line_id", *PrincipalComponents.of(moments, 3).scores())
    projected_points = scores.withColumn("features", F.array("pc1", "pc2", "pc3"))
    assignments = KMeans().fit(projected_points).transform(projected_points)

    pc1_means = dict(assignments.groupBy("cluster_id").avg("pc1").collect())
    sorted_ids = sorted(
        pc1_means, key=lambda cluster_id: (pc1_means[cluster_id], cluster_id)
    )
    new_cluster_id = (
        F.array_position(constant_array(sorted_ids, "int"), F.col("cluster_id")) - 1
    )
    return assignments.select(
        *scores.columns, new_cluster_id.cast("int").alias("cluster_id")
    )


def lda_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three LDA topics to the count vectors; return each term's share, probability and rank."""
    output_path = new_storage_path(spark, "output")
    return discovery.topics(
        spark, CORPUS.path(data_dir), output_path, CORPUS.line_format
    )


@empty_on_insufficient_data("line_id long, topic int, doc_index long, weight double")
def lda_document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three LDA topics to the count vectors and return each document's topic distribution."""
    documents = to_sparse_documents(CORPUS.usable(spark, data_dir))
    mixtures = LatentDirichletAllocation().fit(documents).numbered_mixtures(documents)
    return mixtures.select("line_id", "topic", "doc_index", "weight")


@empty_on_insufficient_data(
    "topic int, word string, word_total long, expected_count double, word_rank int"
)
def text_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words in three LDA topics fitted to raw text, with a 1% minimum document frequency."""
    documents = spread(read_table(spark, data_dir, "documents"), "doc_id")
    vocabulary = Vocabulary.of(documents, "text", min_share=0.01)
    counts = vocabulary.count_terms(documents, "doc_id", "text")
    terms = LatentDirichletAllocation().fit(counts, "doc_id").ranked_terms()
    return terms.join(vocabulary.table, "term").select(
        "topic",
        "word",
        F.rint("term_total").cast("long").alias("word_total"),
        "expected_count",
        F.col("term_rank").alias("word_rank"),
    )


def als_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-10 ALS model and return each rating with its prediction and the overall error."""
    return discovery.factorization(spark, *RATINGS.job_paths(spark, data_dir))


def _read_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate ratings that have non-null user and item IDs and a finite value."""
    is_valid = F.isnotnull("user_id") & F.isnotnull("item_id") & is_finite("rating")
    ratings = read_table(spark, data_dir, "ratings").filter(is_valid).drop("rated_at")
    return materialize(ratings.distinct().drop("rating_id"))


@empty_on_insufficient_data(
    "request_id long, user_id long, item_id long, was_rated boolean, prediction double"
)
def als_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload an ALS model, then score the requests with a known user and item."""
    ratings = _read_training_ratings(spark, data_dir)
    fitted_model = AlternatingLeastSquares().fit(ratings)
    model = fitted_model.save_and_reload(spark, new_storage_path(spark, "model"))

    join_keys = ["user_id", "item_id"]
    rated_pairs = (
        ratings.select(*join_keys).distinct().withColumn("was_rated", F.lit(True))
    )
    requests = read_table(spark, data_dir, "rating_requests").dropna()
    requests = lookup_join(requests, rated_pairs, join_keys, "left")
    was_rated = F.isnotnull("was_rated").alias("was_rated")
    return model.transform(requests.select("request_id", *join_keys, was_rated))


@empty_on_insufficient_data(
    "user_id long, item_rank int, item_id long, prediction double"
)
def als_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated items per user by predicted rating."""
    ratings = _read_training_ratings(spark, data_dir)
    return recommend(AlternatingLeastSquares().fit(ratings), ratings, 10)


def _format_itemsets(itemsets: DataFrame, separator: str) -> DataFrame:
    itemset_text = F.array_join("items", separator).alias("itemset")
    return itemsets.select(itemset_text, F.size("items").alias("n_items"), "freq")


def _itemsets_sql(basket_items_sql: str, separator: str) -> str:
    """Build a query that counts frequent itemsets from distinct ``(basket_id, item)`` rows."""
    return f"""
    WITH RECURSIVE contents AS ({basket_items_sql}),
    basket_count AS (SELECT count(DISTINCT basket_id) FROM contents),
    common AS (FROM contents QUALIFY 5 * count(*) OVER (PARTITION BY item) >= (FROM basket_count)),
    subsets AS (
        SELECT basket_id, [item] AS items FROM common
        UNION ALL
        SELECT basket_id, list_append(items, item) AS grown
        FROM subsets JOIN common USING (basket_id) WHERE item > items[-1]
        QUALIFY 5 * count(*) OVER (PARTITION BY grown) >= (FROM basket_count)
    )
    SELECT array_to_string(items, '{separator}') AS itemset, len(items)::INTEGER AS n_items,
           count(*) AS freq
    FROM subsets GROUP BY items
    """


def frequent_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in the baskets with a minimum support of 20%."""
    itemsets = discovery.itemsets(
        spark, BASKETS.path(data_dir), new_storage_path(spark, "output")
    )
    return _format_itemsets(itemsets, " ")


FREQUENT_ITEMSETS_JOB_SQL = _itemsets_sql(
    f"SELECT line_id AS basket_id, unnest(basket) AS item FROM {BASKETS.usable_sql}",
    " ",
)


def association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items not already in each basket using high-confidence association rules."""
    return discovery.rules(
        spark, BASKETS.path(data_dir), new_storage_path(spark, "output")
    )


ASSOCIATION_RULES_JOB_SQL = f"""
WITH sets AS (SELECT string_split(itemset, ' ') AS items, freq FROM ({FREQUENT_ITEMSETS_JOB_SQL})),
baskets AS {BASKETS.usable_sql},
rules AS (
    SELECT given.items AS antecedent, item, joint.freq / given.freq AS confidence, single.freq
    FROM (SELECT *, unnest(items) AS item FROM sets) AS joint
    JOIN sets AS given ON given.items = list_filter(joint.items, lambda other: other <> item)
    JOIN sets AS single ON single.items = [item]
    WHERE 5 * joint.freq >= 4 * given.freq
)
SELECT line_id, item, count(*) AS n_rules, max(confidence) AS confidence,
       max(rules.confidence / freq) * (SELECT count(*) FROM baskets) AS lift
FROM baskets JOIN rules ON list_has_all(basket, antecedent) AND NOT list_contains(basket, item)
GROUP BY line_id, item
"""


def order_type_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of part types across orders with a minimum support of 20%."""
    line_items = read_table(spark, data_dir, "lineitem").withColumnRenamed(
        "l_partkey", "p_partkey"
    )
    parts = read_table(spark, data_dir, "part").filter(F.isnotnull("p_type"))
    order_parts = lookup_join(spread(line_items, "l_orderkey"), parts, ["p_partkey"])
    # Each task emits only an order's distinct part types, regardless of its line item count.
    baskets = order_parts.groupBy("l_orderkey").agg(
        F.collect_set("p_type").alias("basket")
    )
    return _format_itemsets(frequent_itemsets(baskets), ",")


ORDER_TYPE_ITEMSETS_SQL = _itemsets_sql(
    """SELECT DISTINCT l_orderkey AS basket_id, p_type AS item
       FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_type IS NOT NULL""",
    ",",
)
