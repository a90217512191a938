"""Test that word-by-word encoding matches full-text encoding by the `tokenizers` library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cohortscan.llm import tokenizing
from cohortscan.llm.corpus import get_tokenizer_path
from cohortscan.llm.jobs import TOKENIZER
from tests.llm.samples import EDGE_CASE_TEXTS, reference_token_ids, make_prose


def encode(tokenizer: tokenizing.Tokenizer, texts: list[str | None]) -> list[list[int]]:
    batch = pa.record_batch(
        {"text": pa.array([text or "" for text in texts], pa.string())}
    )
    encoded = tokenizer.encode(iter([batch]))
    return [
        doc_tokens.tolist()
        for _, ids, offsets in encoded
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference(spark, name):
    tokenizer = tokenizing.Tokenizer(spark, get_tokenizer_path(name), 7)
    assert encode(tokenizer, EDGE_CASE_TEXTS) == [
        [*ids, 7] for ids in reference_token_ids(EDGE_CASE_TEXTS, name)
    ]
    assert encode(tokenizer, ["", None]) == [[7], [7]]


def test_unicode_tokenization_matches_reference(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(f" a{char}b{char}" for char in characters)]
    tokenizer = tokenizing.Tokenizer(spark, get_tokenizer_path(TOKENIZER), 0)
    assert encode(tokenizer, texts)[0][:-1] == reference_token_ids(texts)[0]


def test_mixed_whitespace_tokenization_matches_reference(spark):
    tokenizer = tokenizing.Tokenizer(spark, get_tokenizer_path(TOKENIZER), 0)
    reference_tokenizer = tokenizers.Tokenizer.from_str(
        Path(get_tokenizer_path(TOKENIZER)).read_text("utf-8")
    )
    text_strategy = st.text("  \n\n\t\r\x0b\x1c\x85   　a's1é.“", max_size=14)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=20))
    @example(["\n\n", "next text"])
    def assert_matches_reference(texts: list[str]) -> None:
        assert encode(tokenizer, texts) == [
            [*reference_tokenizer.encode(text).ids, 0] for text in texts
        ]

    assert_matches_reference()


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 3000)
    tokenizer = tokenizing.Tokenizer(spark, get_tokenizer_path(TOKENIZER), 0)
    texts = [make_prose(seed, 60) for seed in range(8)]
    assert [encode(tokenizer, [text])[0][:-1] for text in texts] == reference_token_ids(
        texts
    )
