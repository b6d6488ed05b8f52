"""Detect and redact credentials using only SQL functions, without a shuffle.

A broad regex extracts candidates. A random forest trained on labelled findings then filters out
the false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName, as_column, bind
from tallframe.llm.forest import Forest
from tallframe.llm.secret_features import DICTIONARY, features
from tallframe.models.base import Model

# Every alternative starts at a token boundary and none backtracks, so a scan takes linear time.
_CANDIDATE = r"""(?x) (?<![\w+/-]) (?:
      -----BEGIN[A-Z\ ]{0,20}PRIVATE\ KEY-----[A-Za-z\d+/=\s\\]++ -----END[A-Z\ ]{0,40}-----
    # A quoted value after an equals sign or a colon.
    | (?<=["']) (?<=[=:][\ \t]{0,3}["']) [^\s"'/:=]{8,}+ (?=["'])
    # Any other such value.
    | (?<=[=:][\ \t]{0,3}["']?) \w [\w+/.~!\#$%^*-]{7,}+ ={0,2}+ (?![\w(])
    # A long token with a digit or an inner capital; a web token has two more parts.
    | (?=[\w+/-]{16}) (?=.[a-z_+/-]*+[A-Z\d])
      [\w+/-]++ (?:\.[\w-]{16,}+){0,2} (?:={1,2}+(?![\w"']))?
)"""
_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class SecretScanner(Model):
    """A fitted secret scanner.

    Expressions are evaluated per row, so ids, duplicate rows and other columns have no effect, and
    empty input returns an empty result. Texts can be any length. A null ``path`` means unknown.

    Attributes:
        min_score: Minimum fraction of tree votes (inclusive) to classify a candidate as a secret.
    """

    forest: Forest
    dictionary: Sequence[str] = DICTIONARY
    min_score: float = 0.5

    def findings(self, text: ColumnOrName, path: ColumnOrName) -> Column:
        """Return all candidates in order, with ``start``, ``length``, ``score`` and ``is_secret``.

        Positions are zero-based character offsets. Values are omitted so that reports do not leak
        secrets. Null or empty text returns an empty array.
        """

        def build_findings(values: Column, gaps: Column, scores: Column) -> Column:
            def build_finding(stop: Column, index: Column) -> Column:
                length = F.length(values[index])
                score = scores[index]
                prediction = score.alias("score"), (score >= self.min_score).alias(
                    "is_secret"
                )
                return F.struct(
                    (stop - length).alias("start"), length.alias("length"), *prediction
                )

            segment_lengths = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return F.transform(bind(segment_lengths, _prefix_sums), build_finding)

        return F.coalesce(self._with_candidates(text, path, build_findings), F.array())

    def redacted(
        self, text: ColumnOrName, path: ColumnOrName, mask: str = "[SECRET]"
    ) -> Column:
        """Replace each secret with ``mask``, leaving other text and nulls unchanged.

        Write the result, or pass it through ``documents.add_optimizer_barrier``, before Python code
        reads it.
        """

        def rebuild_text(values: Column, gaps: Column, scores: Column) -> Column:
            def mask_if_secret(value: Column, score: Column) -> Column:
                return F.when(score >= self.min_score, mask).otherwise(value)

            parts = F.zip_with(
                gaps,
                F.zip_with(values, scores, mask_if_secret),
                lambda a, b: F.array(a, b),
            )
            return F.array_join(F.flatten(parts), "")

        return F.coalesce(
            self._with_candidates(text, path, rebuild_text), as_column(text)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``findings`` column, computed from ``text`` and ``path``."""
        return df.withColumn("findings", self.findings("text", "path"))

    def _with_candidates(
        self, text: ColumnOrName, path: ColumnOrName, callback: Callable[..., Column]
    ) -> Column:
        """Apply ``callback`` to the candidates, surrounding text and scores; null if none match."""

        def score_candidates(values: Column, gaps: Column) -> Column:
            def build_features(value: Column, index: Column) -> Column:
                return _extract_features(
                    value, gaps[index], gaps[index + 1], path, self.dictionary
                )

            votes = self.forest.votes(F.transform(values, build_features))
            return bind(votes, lambda scores: callback(values, gaps, scores))

        def score_if_nonempty(values: Column) -> Column:
            result = bind(
                F.split(text, _CANDIDATE), lambda gaps: score_candidates(values, gaps)
            )
            return F.when(F.size(values) > 0, result)

        return bind(F.regexp_extract_all(text, F.lit(_CANDIDATE), 0), score_if_nonempty)

    def _describe(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        return cls(**metadata | {"forest": Forest(**metadata["forest"])})


@dataclass(frozen=True)
class SecretTrainer:
    """Fits a :class:`SecretScanner`.

    Attributes:
        max_findings: Maximum number of labelled findings sampled to train the forest.
        dictionary: Lowercase words. The fraction of a candidate they cover is used as a feature.
    """

    trees: int = 32
    depth: int = 10
    max_findings: int = 200_000
    dictionary: Sequence[str] = DICTIONARY
    seed: int = 0

    def fit(self, findings: DataFrame) -> SecretScanner:
        """Train on ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.

        Rows with a null value or label are dropped, and other nulls are treated as empty strings.
        Raises :class:`~tallframe.errors.NotEnoughData` unless both classes are present.
        """
        feature_array = _extract_features(
            F.col("value"), F.col("before"), F.col("after"), "path", self.dictionary
        )
        labelled = findings.dropna(subset=["value", "is_secret"])
        examples = labelled.select(
            feature_array.alias("features"), F.col("is_secret").alias("label")
        )
        forest = Forest.fit(
            examples, self.trees, self.depth, self.max_findings, self.seed
        )
        return SecretScanner(forest, self.dictionary)


def _extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: ColumnOrName,
    dictionary: Sequence[str],
) -> Column:
    context_length = F.lit(_CONTEXT_CHARACTERS)
    before = F.right(before, context_length)
    after = F.left(after, context_length)
    return features(value, before, after, as_column(path), dictionary)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling the stride; appending one at a time would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers))).cast("int"))
    return F.aggregate(exponents, numbers, add_shifted)
