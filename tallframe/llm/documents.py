"""Identify, filter and deduplicate document rows while avoiding shuffles of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.operators.joins import broadcast_if_small
from tallframe.operators.sieve import bloom_filter_join
from tallframe.storage import store

ROW_KEY = "row"
# Size of one row key as counted against the broadcast limit, including its hash table entry.
ROW_VALUES = 4


def row_key() -> Column:
    """Build a key that identifies a row even with a null or duplicate id, sorting by id first."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias(ROW_KEY)


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows marked ``kept``, with all their columns, deduplicated by row key.

    ``decisions`` must contain the :func:`row_key` of every row in ``docs``. No text is shuffled if
    the keys of the dropped rows can be broadcast. Otherwise, only the rows that pass a Bloom
    filter of those keys are shuffled.
    """
    per_key = decisions.groupBy(ROW_KEY).agg(
        F.every("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = store(per_key.filter(~F.col("kept") | (F.col("rows") > 1)))
    num_affected, num_duplicates = affected_keys.agg(
        F.count("*"), F.count_if("kept")
    ).first()

    keyed = docs.select(row_key(), F.struct("*").alias("doc"))
    result = bloom_filter_join(
        keyed,
        affected_keys,
        [ROW_KEY],
        "left_anti",
        num_affected,
        num_affected * ROW_VALUES,
    )
    if num_duplicates:
        duplicate_keys = broadcast_if_small(
            affected_keys.filter("kept"), num_duplicates * ROW_VALUES
        )
        result = result.union(
            keyed.join(duplicate_keys, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY])
        )
    return result.select("doc.*")


def add_optimizer_barrier(docs: DataFrame) -> DataFrame:
    """Pass the rows through a generator so that Spark cannot inline their expressions downstream.

    Spark fails when nested array functions are inlined into the argument of a Python UDF.
    """
    return docs.select(F.inline(F.array(F.struct("*"))))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` row per non-null id, keeping the maximum text."""
    valid_docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.isnotnull("doc_id")
    )
    duplicate_ids = valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    if not (num_duplicates := duplicate_ids.count()):
        return valid_docs
    duplicate_ids = broadcast_if_small(duplicate_ids, num_duplicates)
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    return valid_docs.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)
