"""Tests for language identification: Viterbi decoding, mixed-text spans and held-out accuracy."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallframe.llm.language import LanguageTrainer
from tallframe.llm.queries import document_languages
from tallframe.llm.viterbi import decode_spans
from tests.llm.corpus import documents, random_text, read_table_rows, make_texts
from tests.support import assert_rows_equal, make_dataframe

# Synthetic languages: two overlapping Latin alphabets and a Cyrillic one.
ALPHABETS = {
    "aa": "abcdefghijklmnop",
    "zz": "ijklmnopqrstuvwxyzé",
    "ru": "абвгдежзиклмн",
}
LABELLED_SCHEMA = "text string, lang string"


def random_language_text(lang, seed, n_words):
    return random_text(seed, n_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def training():
    sizes = {"aa": 300, "zz": 200, "ru": 100}
    rows = [
        (random_language_text(lang, seed, n_words), lang)
        for lang, n_words in sizes.items()
        for seed in range(20)
    ]
    return [*rows, (None, "aa"), ("unlabelled", None), ("1234", "digits")]


@pytest.fixture(scope="module")
def model(spark, training, tmp_path_factory):
    fitted = LanguageTrainer().fit(make_dataframe(spark, training, LABELLED_SCHEMA))
    return fitted.save_and_reload(spark, str(tmp_path_factory.mktemp("languages")))


def best_path_score(scores, penalty):
    totals = np.zeros(scores.shape[1])
    for step_scores in scores:
        totals = np.maximum(totals, totals.max() - penalty) + step_scores
    return totals.max()


@pytest.mark.parametrize("penalty", [1, 6, 200])
def test_viterbi_finds_optimal_path_across_lanes(penalty):
    offsets = np.cumsum([0, 0, 1, 127, 1, 900, 0, 300, 2])
    scores = (
        np.random.default_rng(penalty)
        .integers(-4, 1, (offsets[-1], 3))
        .astype(np.int32)
    )
    spans = decode_spans(scores, offsets, penalty)
    labels = np.repeat(spans.label, spans.stop - spans.start)
    for start, stop in pairwise(offsets):
        path = labels[start:stop]
        switches = np.count_nonzero(np.diff(path))
        total = scores[np.arange(start, stop), path].sum() - penalty * switches
        assert total == best_path_score(scores[start:stop], penalty)


def test_splits_mixed_language_text_into_spans(model, small_portions):
    parts = [
        random_language_text("zz", 91, 60),
        random_language_text("ru", 92, 1),
        random_language_text("aa", 93, 200),
    ]
    parts.append(random_language_text("zz", 94, 40))
    text = "… " + " – ".join(parts)
    prediction = model.identify_texts(make_texts(["é", text]))[1].as_py()
    assert [span["lang"] for span in prediction["spans"]] == ["zz", "ru", "aa", "zz"]
    assert [text[span["start"] : span["stop"]] for span in prediction["spans"]] == parts
    letter_fraction = sum(map(str.isalpha, parts[2])) / sum(map(str.isalpha, text))
    assert (prediction["lang"], prediction["score"]) == ("aa", letter_fraction)


def test_switch_penalty_prevents_split_on_short_foreign_word(model):
    text = f"{random_language_text('aa', 1, 20)} xy {random_language_text('aa', 2, 20)}"
    assert len(model.identify_texts(make_texts([text]))[0]["spans"]) == 1


def test_predictions_for_edge_case_rows(spark, model):
    cases = [
        (1, None, "und", 0.0, False),
        (2, "", "und", 0.0, False),
        (3, "12 + 3 = 15 \u0301 😀", "und", 0.0, False),
        (4, "漢字", "aa", 0.0, False),
        (5, "ЖЗ abc", "aa", 0.6, True),
        (6, "жз ab", "aa", 0.5, True),
        (None, "WXYZ", "zz", 1.0, True),
        *[(7, "ж", "ru", 1.0, True)] * 2,
        (8, "abc def " * 400_000, "aa", 1.0, True),
    ]
    docs = documents(spark, [case[:2] for case in cases]).withColumn(
        "v", model.identify("text")
    )
    assert_rows_equal(
        docs.select("doc_id", "text", "v.lang", "v.score", model.accepts("text")), cases
    )
    assert documents(spark, []).select(model.identify("text")).collect() == []


def test_training_is_independent_of_order_and_partitioning(
    spark, training, model, small_portions
):
    retrained = LanguageTrainer().fit(
        make_dataframe(spark, training[::-1], LABELLED_SCHEMA).repartition(3)
    )
    assert retrained.languages == model.languages == ["aa", "zz", "ru"]
    assert np.array_equal(retrained.weights, model.weights)


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageTrainer().fit(make_dataframe(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "words"), (2, None), (3, "42")])
    result = docs.select(model.identify("text")["lang"], model.accepts(F.col("text")))
    assert_rows_equal(result, [("und", True), ("und", False), ("und", False)])


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    rows = document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [(row, docs_by_id[row.doc_id]) for row in rows if row.held_out]
    hits = [
        row.lang_pred == doc["lang"]
        for row, doc in held_out
        if doc["lang"] and doc["text"]
    ]
    assert np.mean(hits) > 0.97
