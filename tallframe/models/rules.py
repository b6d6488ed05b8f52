"""Association rule generation from frequent itemsets, and rule-based suggestions for baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.limits import Limits
from tallframe.operators.joins import many_to_many_join


def association_rules(
    itemsets_df: DataFrame, basket_count: int, min_confidence: float
) -> DataFrame:
    """Generate ``antecedent`` -> ``item`` rules with their support, confidence and lift."""
    exploded_df = itemsets_df.withColumn("item", F.explode("items"))
    rules_df = exploded_df.withColumn(
        "antecedent", F.array_remove("items", F.col("item"))
    )
    item_freq_df = exploded_df.filter(F.size("items") == 1).selectExpr(
        "item", "freq AS item_freq"
    )
    counts_df = rules_df.join(
        itemsets_df.toDF("antecedent", "given"), "antecedent"
    ).join(item_freq_df, "item")
    confidence = F.col("freq") / F.col("given")
    return counts_df.filter(confidence >= min_confidence).select(
        "antecedent",
        "item",
        (F.col("freq") / basket_count).alias("support"),
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("item_freq")).alias("lift"),
    )


def suggestions(
    baskets_df: DataFrame, rules_df: DataFrame, key: str = "line_id"
) -> DataFrame:
    """Suggest new items per ``basket``, with the matching rule count and max confidence and lift.

    A rule is evaluated only against baskets that contain the first item of its antecedent.
    """
    # Estimate the size in numeric values, counting each character as one eighth of a value.
    rules_size = rules_df.agg(
        F.sum(8 + F.length(F.concat_ws("", "antecedent", "item")) / 8)
    ).first()[0]
    keyed_rules_df = rules_df.withColumn("anchor", F.get("antecedent", 0))
    basket_items_df = baskets_df.select(
        key, "basket", F.explode(F.array_distinct("basket")).alias("anchor")
    )
    if Limits.of(rules_df.sparkSession).can_broadcast(rules_size or 0):
        candidates_df = basket_items_df.join(F.broadcast(keyed_rules_df), "anchor")
    else:
        candidates_df = many_to_many_join(basket_items_df, keyed_rules_df, ["anchor"])

    has_antecedent = F.forall(
        "antecedent", lambda item: F.array_contains("basket", item)
    )
    matched_df = candidates_df.filter(
        ~F.array_contains("basket", F.col("item")) & has_antecedent
    )
    max_metrics = (F.max(name).alias(name) for name in ("confidence", "lift"))
    return matched_df.groupBy(key, "item").agg(
        F.count("*").alias("n_rules"), *max_metrics
    )
