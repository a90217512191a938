"""Test the corpus jobs on the supplied tables against plain Python and the tokenizer libraries."""

import html
import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortscan.llm import bpe, jobs
from cohortscan.llm.corpus import get_tokenizer_path
from tests.llm.samples import reference_token_ids, lowercase_ascii, split_words
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_simhash import fingerprint
from tests.support import data_dir, rows_of


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_rule_verdicts_match_quality_labels(spark, folder):
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    verdicts_df = (
        jobs.rule_verdicts(spark, folder)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert set(rows_of(verdicts_df.select("quality", "kept"))) == {
        (0, False),
        (1, True),
    }


def test_page_texts_extracts_article_text(spark, folder):
    expected = []
    for page in pq.read_table(f"{folder}/pages.parquet").sort_by("page_id").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", article))))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(jobs.page_texts(spark, folder)) == expected


def test_stored_tokens(spark, folder, texts):
    token_arrays = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in reference_token_ids(texts.values())
    ]
    offsets = np.cumsum([0, *map(len, token_arrays)])
    expected = list(
        zip(texts, offsets, map(len, token_arrays), map(zlib.crc32, token_arrays))
    )
    assert rows_of(jobs.stored_tokens(spark, folder)) == expected


def test_fingerprints_are_hex_encoded(spark, folder, texts):
    actual = rows_of(jobs.text_groups(spark, folder).select("doc_id", "fingerprint"))
    assert actual == [
        (doc_id, f"{fingerprint(text, 3):016x}") for doc_id, text in texts.items()
    ]


def test_a_tenth_is_held_out_of_the_language_model(spark, folder, texts):
    tokens_by_doc = {
        doc_id: [*split_words(lowercase_ascii(text)), " "]
        for doc_id, text in texts.items()
    }
    holdout_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - holdout_ids
        for token in tokens_by_doc[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    actual = rows_of(jobs.language_scores(spark, folder))
    for row, (doc_id, tokens) in zip(actual, tokens_by_doc.items(), strict=True):
        n_in_vocab = sum(token in counts for token in tokens)
        assert row[:5] == (
            doc_id,
            doc_id in holdout_ids,
            len(tokens),
            n_in_vocab,
            counts.total(),
        )
        assert row[5] == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens)
        )


def test_bpe_digests_match_tiktoken(spark, folder, texts):
    encoding = make_tiktoken_encoding(
        bpe.Vocabulary.from_file(get_tokenizer_path(jobs.MULTILINGUAL_RANKS))
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert rows_of(jobs.bpe_round_trip(spark, folder)) == expected
