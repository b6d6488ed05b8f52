"""Language identification for whole texts and for spans within mixed-language texts.

A word's script determines its candidate languages, and its character n-grams give it a score for
each candidate. Viterbi decoding then labels every word, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName
from tallframe.linalg.arrays import starts_of
from tallframe.llm.texts import (
    TextBatch,
    class_table,
    limit_batch_bytes,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
    encode_utf8,
)
from tallframe.llm.viterbi import decode_spans
from tallframe.models.base import Model
from tallframe.operators.partitions import Batches

UNDETERMINED = "und"
PREDICTION_TYPE = (
    "lang string, score double, spans array<struct<start long, stop long, lang string>>"
)

# Together with the bucket count, this caps the model, which is sent to every task, at 32 MiB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_LONGEST_NGRAM = 3
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Scores are fixed-point integers, so results do not depend on summation order.
_UNITS_PER_NAT = 192

# The Unicode blocks of each script. All other letters are treated as one extra script.
SCRIPTS = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids: 0 for word separators, then one per entry of SCRIPTS, then one for all other letters.
_SCRIPT_NUMBERS = len(SCRIPTS) + 2


def _build_script_table() -> np.ndarray:
    """Build a code point lookup: ``2 * script_id`` for combining marks, plus 1 for letters."""
    categories = class_table({1: r"\p{M}", 2: r"\p{L}"})
    scripts = np.full_like(categories, _SCRIPT_NUMBERS - 1)
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return 2 * scripts * (categories > 0) + (categories == 2)


class _Words(NamedTuple):
    """Single-script runs of letters and marks. Word *i* is ``different[places[i]]``."""

    starts: np.ndarray
    stops: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    different: TextBatch
    places: np.ndarray

    @staticmethod
    def find(texts: TextBatch, script_table: np.ndarray) -> _Words:
        classes = texts.classes(script_table)
        is_boundary = texts.borders()
        scripts = classes >> 1
        is_boundary[1:-1] |= scripts[:-1] != scripts[1:]
        bounds = np.flatnonzero(is_boundary)
        cumulative_letters = np.cumsum(
            classes & texts.starts_character(), dtype=np.int32
        )
        letter_counts = np.diff(cumulative_letters[bounds[1:] - 1], prepend=0)
        runs = np.flatnonzero(letter_counts)
        word_texts = TextBatch.of(TextBatch(texts.data, bounds).to_arrow().take(runs))
        starts = bounds[runs]
        return _Words(
            starts,
            bounds[runs + 1],
            scripts[starts],
            letter_counts[runs],
            *word_texts.distinct(),
        )

    def ngrams(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-gram hash buckets and character counts of the distinct words.

        Words are lowercased and given a trailing space. There is one bucket array per n, holding
        the bucket of the n-gram that ends at each character.
        """
        lowercased = pc.utf8_lower(self.different.to_arrow().cast(pa.string()))
        padded = pc.binary_join_element_wise(lowercased, "", " ")
        text = " " + TextBatch.of(padded).data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        hashes = [code_points * _HASH_FACTOR]
        while len(hashes) < _LONGEST_NGRAM:
            # An n-gram can include the space before its word, but nothing before that space.
            prefixes = np.where(
                code_points == ord(" "), hashes[0] + len(hashes), hashes[-1]
            )
            hashes.append((np.roll(prefixes, 1) + code_points) * _HASH_FACTOR)
        buckets = [ngram_hashes[1:] >> (32 - _BUCKET_BITS) for ngram_hashes in hashes]
        return buckets, pc.utf8_length(padded).to_numpy()

    def counts(self) -> np.ndarray:
        """Return n-gram counts per bucket, followed by letter counts per script."""
        ngrams, lengths = self.ngrams()
        frequencies = np.repeat(np.bincount(self.places).astype(float), lengths)
        bucket_counts = sum(
            np.bincount(buckets, frequencies, _BUCKETS) for buckets in ngrams
        )
        script_counts = np.bincount(self.scripts, self.letters, _SCRIPT_NUMBERS)
        return np.concatenate([bucket_counts, script_counts]).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel(Model):
    """A trained language identifier, with languages in descending order of training text size.

    Attributes:
        weights: An n-gram's contribution to a word's log probability, by bucket and language.
        candidates: Whether a language is written in a script, indexed by script and language.
    """

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    switch_penalty: int
    script_table: np.ndarray

    def identify(self, text: ColumnOrName) -> Column:
        """Predict the language of a text of any length, as a ``PREDICTION_TYPE`` struct.

        ``spans`` use 0-based character offsets with an exclusive ``stop``. ``lang`` is the language
        whose spans contain the most letters, and ``score`` is their fraction of all letters; ties
        go to the earlier language. Letters in a script that no language uses are left unassigned,
        so a text with only such letters gets the first language with score 0. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        if not self.languages:
            prediction = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array())
            return prediction.cast(f"struct<{PREDICTION_TYPE}>")
        return map_texts(encode_utf8(text), self.identify_texts, PREDICTION_TYPE)

    def accepts(self, text: ColumnOrName, min_score: float = 1 / 3) -> Column:
        """Check if a text is in a known language. An empty model accepts any text with a letter."""
        if not self.languages:
            return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))
        prediction = self.identify(text)
        return (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``verdict`` column with the prediction for each row's ``text``."""
        return df.withColumn("verdict", self.identify("text"))

    def identify_texts(self, texts: TextBatch) -> pa.Array:
        """Predict languages for one batch. This is the executor side of :meth:`identify`."""
        starts, stops, letter_counts, is_scored, scores = map(
            np.concatenate, zip(*self._scored_words(texts))
        )
        total_letters = np.diff(
            lengths_to_offsets(letter_counts)[starts.searchsorted(texts.offsets)]
        )
        starts, stops, letter_offsets = (
            starts[is_scored],
            stops[is_scored],
            lengths_to_offsets(letter_counts[is_scored]),
        )
        spans = decode_spans(
            scores, starts.searchsorted(texts.offsets), self.switch_penalty
        )

        letters_by_lang = np.zeros((len(total_letters), len(self.languages)))
        span_letters = letter_offsets[spans.stop] - letter_offsets[spans.start]
        np.add.at(letters_by_lang, (spans.sequence, spans.label), span_letters)
        labels = pa.array([*self.languages, UNDETERMINED])
        continuation_bytes = np.flatnonzero(~texts.starts_character())
        text_start, start, stop = (
            byte_offset - continuation_bytes.searchsorted(byte_offset)
            for byte_offset in (
                texts.offsets[spans.sequence],
                starts[spans.start],
                stops[spans.stop - 1],
            )
        )
        return to_struct_array(
            lang=labels.take(
                np.where(
                    total_letters > 0,
                    letters_by_lang.argmax(axis=1),
                    len(self.languages),
                )
            ),
            score=letters_by_lang.max(axis=1) / np.maximum(total_letters, 1),
            spans=pa.ListArray.from_arrays(
                spans.sequence.searchsorted(np.arange(len(texts.offsets))).astype(
                    np.int32
                ),
                to_struct_array(
                    start=start - text_start,
                    stop=stop - text_start,
                    lang=labels.take(spans.label),
                ),
            ),
        )

    def _scored_words(self, texts: TextBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield word starts, stops, letter counts, a has-candidates mask and candidate scores."""
        # The best path never stays in a language that costs more than switching away and back.
        score_floor = -2 * self.switch_penalty - 1
        offset = 0
        for sub_batch in texts.portions():
            words = _Words.find(sub_batch, self.script_table)
            ngrams, lengths = words.ngrams()
            char_scores = sum(self.weights.take(buckets, axis=0) for buckets in ngrams)
            scores = np.add.reduceat(char_scores, starts_of(lengths), dtype=np.int64)
            scripts = np.zeros(len(scores), np.uint8)
            scripts[words.places] = words.scripts
            is_candidate = self.candidates[scripts]
            max_scores = scores.max(
                axis=1, keepdims=True, where=is_candidate, initial=-(2**62)
            )
            scores = (
                np.where(is_candidate, scores - max_scores, score_floor)
                .clip(score_floor)
                .astype(np.int32)
            )

            is_scored = is_candidate.any(axis=1)[words.places]
            scores = scores.take(words.places[is_scored], axis=0)
            yield words.starts + offset, words.stops + offset, words.letters, is_scored, scores
            offset += len(sub_batch.data)

    def _describe(self) -> dict[str, Any]:
        arrays = {
            "weights": self.weights.T.tolist(),
            "candidates": self.candidates.T.tolist(),
        }
        return {
            "languages": self.languages,
            "switch_penalty": self.switch_penalty,
        } | arrays

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        weights = np.array(metadata.pop("weights"), np.int16).T.copy()
        candidates = np.array(metadata.pop("candidates"), bool).T
        arrays = {
            "weights": weights,
            "candidates": candidates,
            "script_table": _build_script_table(),
        }
        return cls(**metadata, **arrays)


@dataclass(frozen=True)
class LanguageTrainer:
    """Trains a :class:`LanguageModel` from feature counts over all labelled texts, in one pass.

    Attributes:
        switch_penalty: The cost of a language switch, in nats.
        min_script_share: A language uses a script if more than this fraction of its letters do.
        smoothing: The fraction of a language's n-gram probability spread evenly over all buckets.
    """

    switch_penalty: float = 12.0
    min_script_share: float = 0.02
    smoothing: float = 0.01

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train on ``text`` and ``lang``, ignoring rows with a null in either or with no letters.

        Duplicate rows are counted each time. Empty input produces a model with no languages.
        """
        labelled_df = docs.select("lang", encode_utf8("text").alias("text")).filter(
            F.isnotnull("lang")
        )
        languages_df = labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1)
        languages = sorted(row.lang for row in languages_df.collect())
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        counts = _count_features(labelled_df, languages)

        letter_counts = counts[_BUCKETS:].sum(axis=0)
        lang_indices = np.argsort(-letter_counts, kind="stable")[
            : np.count_nonzero(letter_counts)
        ]
        ngram_counts = counts[:_BUCKETS, lang_indices]
        script_counts = counts[_BUCKETS:, lang_indices]
        probs = (1 - self.smoothing) * ngram_counts / ngram_counts.sum(
            axis=0
        ) + self.smoothing / _BUCKETS
        weights = np.rint(np.log(probs) * _UNITS_PER_NAT / _LONGEST_NGRAM)
        return LanguageModel(
            languages=[languages[index] for index in lang_indices],
            weights=np.ascontiguousarray(weights, np.int16),
            candidates=script_counts
            > self.min_script_share * letter_counts[lang_indices],
            switch_penalty=max(1, round(self.switch_penalty * _UNITS_PER_NAT)),
            script_table=_build_script_table(),
        )


def _count_features(labelled_df: DataFrame, languages: list[str]) -> np.ndarray:
    """Sum :meth:`_Words.counts` over all texts into a matrix with one column per language."""
    script_table = _build_script_table()

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros((len(languages), _BUCKETS + _SCRIPT_NUMBERS), np.int64)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = TextBatch.of(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                for sub_batch in texts.portions():
                    totals[languages.index(lang)] += _Words.find(
                        sub_batch, script_table
                    ).counts()
        language, feature = totals.nonzero()
        yield pa.record_batch(
            {"language": language, "feature": feature, "n": totals[totals > 0]}
        )

    limit_batch_bytes(labelled_df.sparkSession)
    partial_counts = labelled_df.mapInArrow(
        count_partition, "language long, feature long, n long"
    )
    aggregated = partial_counts.groupBy("feature", "language").sum("n").toArrow()
    feature, language, total = (column.to_numpy() for column in aggregated.columns)
    counts = np.zeros((_BUCKETS + _SCRIPT_NUMBERS, len(languages)), np.int64)
    counts[feature, language] = total
    return counts
