"""Fixtures for the tokenizers and a chunk size small enough to split short texts."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tallframe.llm import texts
from tallframe.llm.bpe import BytePairCodec
from tallframe.llm.queries import tokenizer_path


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.load(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))


@pytest.fixture
def small_portions(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(texts, "PORTION_BYTES", 200)
