"""Test that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import random
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken

from cohortscan.llm import bpe
from cohortscan.llm.corpus import get_tokenizer_path
from cohortscan.llm.jobs import MULTILINGUAL_RANKS
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tests.support import create_df, rows_of


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(get_tokenizer_path(MULTILINGUAL_RANKS))


def make_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("replay_bytes", [200, bpe.MERGE_BATCH_BYTES])
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, replay_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "=" * 20_001,
        " " * 999 + "x",
        "ababababa bababab",
    ]
    rows = [*enumerate(texts), (90, "twice"), (90, "twice"), (None, "no id")]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, replay_bytes)
    encode = make_tiktoken_encoding(vocabulary).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert rows_of(bpe.decode(encoded_df, vocabulary)) == expected
    assert (
        rows_of(bpe.round_trip(documents(spark, rows), vocabulary, replay_bytes))
        == expected
    )


def test_encoding_matches_tiktoken_for_all_code_points(vocabulary):
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(f"{char}'s " for char in chunk) for chunk in batched(chars, 500)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    actual = pa.Table.from_batches(
        bpe._encode_batches(vocabulary, bpe.MERGE_BATCH_BYTES, [batch])
    )["ids"]
    encode = make_tiktoken_encoding(vocabulary).encode_ordinary
    assert [
        text[0] for text, ids in zip(texts, actual) if ids.as_py() != encode(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_arbitrary_merge_order(seed):
    rng = random.Random(seed)

    def random_word(max_length: int) -> bytes:
        return bytes(rng.choices(b"aab", k=rng.randint(2, max_length)))

    tokens = dict.fromkeys(
        [*(bytes([n]) for n in range(256)), *(random_word(5) for _ in range(25))]
    )
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    words = sorted({random_word(24) for _ in range(200)})
    encode = make_tiktoken_encoding(vocabulary).encode_ordinary
    actual = bpe._encode_words(vocabulary, pa.array(words)).to_pylist()
    assert actual == [encode(word.decode()) for word in words]


def test_decode_handles_empty_null_and_invalid_ids(spark, vocabulary):
    rows = enumerate([[], None, [-1], [0, 10**6], [None], [0]])
    decoded_df = bpe.decode(
        create_df(spark, "doc_id bigint, ids array<int>", rows), vocabulary
    )
    assert [row[2] for row in rows_of(decoded_df)] == [
        b"",
        None,
        None,
        None,
        None,
        b"!",
    ]


def test_handles_empty_input_and_invalid_utf8(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )
    # Synthetic bytes that are not valid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, vocabulary), vocabulary).first()[2]
        == "a�".encode()
    )
