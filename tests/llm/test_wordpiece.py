"""Tests for WordPiece token counts against full tokenization by the ``tokenizers`` library."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallframe.llm import wordpiece
from tallframe.llm.queries import tokenizer_path, word_piece_counts
from tallframe.llm.wordpiece import WordPieceCounter, load_sentencepiece_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_table_rows
from tests.support import assert_rows_equal


def build_wordpiece_tokenizer(vocabulary):
    token_ids = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def reference_token_counts(tokenizer, text):
    encoding = tokenizer.encode(text or "")
    return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)


@pytest.fixture(scope="module")
def vocabulary():
    return load_sentencepiece_vocabulary(tokenizer_path("piece_bpe_32k.model"))


def test_failed_long_match_falls_back_to_multiple_pieces():
    counter = WordPieceCounter.of(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    words = [b"abcdz", b"abcdx", b"abcdy", b"abcd", b"abcz", b"b"]
    assert list(map(counter.pieces_in, words)) == [4, 1, 3, 0, 0, 0]


def test_counts_match_greedy_tokenization_for_any_vocabulary(monkeypatch):
    monkeypatch.setattr(wordpiece, "class_table", lambda classes: None)
    piece_strategy = st.builds(
        str.__add__, st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=4)
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.sets(piece_strategy), st.lists(st.text("ab", min_size=1)))
    def assert_counts_match(vocabulary, words):
        counter = WordPieceCounter.of(vocabulary)
        tokenizer = build_wordpiece_tokenizer(vocabulary)
        for word in words:
            _, token_count, unknown_count = reference_token_counts(tokenizer, word)
            assert counter.pieces_in(word.encode()) == token_count - unknown_count

    assert_counts_match()


def test_counts_very_long_word_in_linear_time():
    counter = WordPieceCounter.of(["a", "##a", "##" + "a" * 5000 + "b"])
    assert counter.pieces_in(b"a" * 500_000) == 500_000


def test_count_handles_edge_cases_and_empty_input(spark, vocabulary, small_portions):
    counter = WordPieceCounter.of(vocabulary)
    tokenizer = build_wordpiece_tokenizer(vocabulary)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id!?"),
        (4, "twice"),
        (4, "twice"),
        (9, random_text(1, 5000)),
    ]
    counts_df = documents(spark, rows).withColumn("counts", counter.count("text"))
    assert_rows_equal(
        counts_df.select("doc_id", "counts.*"),
        [(n, *reference_token_counts(tokenizer, t)) for n, t in rows],
    )
    assert documents(spark, []).select(counter.count("text")).collect() == []


def test_query_matches_reference_counts_for_every_document(spark, data_dir, vocabulary):
    tokenizer = build_wordpiece_tokenizer(vocabulary)
    rows = read_table_rows(data_dir, "documents")
    expected = [
        (row["doc_id"], *reference_token_counts(tokenizer, row["text"])) for row in rows
    ]
    assert_rows_equal(word_piece_counts(spark, data_dir), expected)
