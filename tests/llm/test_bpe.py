"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallframe.llm.bpe import ID_TYPE, BytePairCodec, unpack_token_ids, token_count
from tallframe.llm.queries import bpe_round_trip, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    make_texts,
)
from tests.support import assert_rows_equal, explain_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u3000'stredvlm1.é漢",
    "  ",
    "'re",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
texts_strategy = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    min_size=1,
)


def assert_same_ids(codec, tokenizer, texts):
    actual = codec.encode_texts(make_texts(texts)).to_pylist()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(texts_strategy)
def test_encode_matches_reference_tokenizer(codec, tokenizer, texts):
    assert_same_ids(codec, tokenizer, texts)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)), min_size=1)
)
def test_decode_matches_reference_tokenizer(codec, tokenizer, sequences):
    packed = make_texts([np.array(ids, ID_TYPE).tobytes() for ids in sequences])
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert codec.decode_texts(packed).to_pylist() == expected


def test_long_fragments_and_chunking_preserve_token_ids(
    codec, tokenizer, small_portions
):
    unspaced = [
        random_text(1, 900).replace(" ", ""),
        random_text(2, 900, "acgt").replace(" ", ""),
    ]
    runs = [
        unit * count
        for unit in ("a", " ", "=", "ab", "漢", "0")
        for count in (63, 64, 65, 999)
    ]
    assert_same_ids(
        codec, tokenizer, [*unspaced, *runs, " ".join(EDGE_CASE_TEXTS[1:] * 20)]
    )


def test_encodes_large_text_without_split_points(codec, tokenizer):
    assert_same_ids(codec, tokenizer, ["a" * 1_000_001, "ha" * 300_000, " " * 100_000])


def test_joinable_byte_pairs_match_vocabulary(codec):
    tokens = codec.spellings.to_arrow().to_pylist()
    byte_pairs = {
        first << 8 | second
        for token in tokens
        for first, second in zip(token, token[1:])
    }
    assert set(np.flatnonzero(codec.joinable)) == byte_pairs
    assert len(byte_pairs) < 2**16 / 10


def test_edge_case_rows_round_trip_without_shuffle(spark, codec, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (99, "go on " * 400_000),
    ]
    encoded = documents(spark, rows).withColumn("ids", codec.encode("text"))
    result = encoded.select(
        "doc_id",
        token_count("ids"),
        F.slice(unpack_token_ids("ids"), 1, 50),
        codec.decode("ids"),
    )
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert_rows_equal(
        result, [(n, len(i), i[:50], text or "") for (n, text), i in zip(rows, ids)]
    )
    assert "Exchange" not in explain_plan(result)


def test_handles_empty_table_and_null_token_ids(spark, codec):
    assert documents(spark, []).select(codec.encode("text")).collect() == []
    assert (
        spark.range(1).select(codec.decode(F.lit(None).cast("binary"))).first()[0] == ""
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(tokenizer_path("word_bpe_49k.json"))


def test_query_returns_expected_hashes_for_every_document(spark, data_dir, tokenizer):
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        text = row["text"] or ""
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(bpe_round_trip(spark, data_dir), expected)
