"""Convert raw text into term counts for topic modeling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.functions.text import words
from tallframe.limits import Limits
from tallframe.models.itemsets import min_support_count
from tallframe.operators.joins import lookup_join
from tallframe.operators.ordering import with_row_index
from tallframe.operators.rows import filter_without_pushdown
from tallframe.storage import materialize


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` mapping each ``word`` to a 0-based ``term`` index in code point order.

    Attributes:
        table_values: The table's size, as a number of 8-byte values.
    """

    table: DataFrame
    table_values: int

    @classmethod
    def of(cls, documents: DataFrame, text_col: str, min_share: float) -> Vocabulary:
        """Build a vocabulary of words found in at least ``min_share`` of documents with words."""
        # Words are never empty, so an empty-string sentinel counts the documents in the same scan.
        words_with_sentinel = F.when(F.size("words") > 0, F.array_append("words", ""))
        frequencies = materialize(
            documents.select(F.array_distinct(words(text_col)).alias("words"))
            .select(F.explode(words_with_sentinel).alias("word"))
            .groupBy("word")
            .count()
        )
        document_count = frequencies.agg(F.max("count")).first()[0] or 0
        is_frequent = F.col("count") >= min_support_count(min_share, document_count)
        frequent_words = materialize(
            frequencies.filter(is_frequent & (F.col("word") != "")).select("word")
        )
        table = materialize(with_row_index(frequent_words, ["word"], "term"))
        size = table.agg(F.sum(F.ceil(F.octet_length("word") / 8) + 2)).first()[0]
        return cls(table, size or 0)

    def count_terms(self, documents: DataFrame, key: str, text_col: str) -> DataFrame:
        """Return each document's sparse term counts as ``indices`` and ``entries``.

        Documents with no vocabulary terms are dropped. If the vocabulary can be broadcast, no
        shuffle is needed.
        """
        limits = Limits.of(documents.sparkSession)
        if self.table_values == 0 or not limits.can_broadcast(self.table_values):
            return self._count_by_joining(documents, key, text_col)
        vocabulary = self.table.toArrow().sort_by("term")["word"].to_pylist()
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="words", outputCol="vector"
        )
        tokenized = documents.filter(F.isnotnull(text_col)).select(
            key, words(text_col).alias("words")
        )
        vectorized = vectorizer.transform(tokenized).select(
            key, F.unwrap_udt("vector").alias("sparse")
        )
        non_empty = filter_without_pushdown(
            vectorized, F.size("sparse.indices") > 0, ["sparse"]
        )
        return non_empty.select(
            key, "sparse.indices", F.col("sparse.values").alias("entries")
        )

    def _count_by_joining(
        self, documents: DataFrame, key: str, text_col: str
    ) -> DataFrame:
        tokens = documents.select(key, F.explode(words(text_col)).alias("word"))
        return (
            lookup_join(tokens, self.table, ["word"], table_values=self.table_values)
            .groupBy(key, "term")
            .count()
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("term", "count"))).alias("terms"))
            .select(key, "terms.term", "terms.count")
            .toDF(key, "indices", "entries")
        )
