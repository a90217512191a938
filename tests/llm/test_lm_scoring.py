"""Test Bloom filter guarantees and compare LM scores with a dictionary-based reference model."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cohortscan.llm import bloom, runs
from cohortscan.llm.lm_scoring import Smoothing, score_documents
from cohortscan.llm.ngram_counts import count_ngrams
from cohortscan.operators.joins import BROADCAST_SETTING
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    make_prose,
    split_words,
)
from tests.support import physical_plan, rows_of

END = " "


def ngrams_by_token(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = (END, *split_words(lowercase_ascii(text)), END)
    ends = range(2, len(tokens) + 1)
    return [
        [tokens[end - n : end] for n in range(1, min(order, end) + 1)] for end in ends
    ]


def reference_lm_scores(train_texts: list, texts: list, order: int) -> list[tuple]:
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in ngrams_by_token(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def quantised_count(ngram: tuple) -> float:
        return counts[ngram] and (3 * 2 ** int(math.log2(counts[ngram])) - 1) / 2

    def probability(ngrams: list[tuple]) -> float:
        prob = (quantised_count(ngrams[0]) + 0.1) / total
        for ngram in ngrams[1:]:
            context_count = quantised_count(ngram[:-1])
            weight = Smoothing.prior + Smoothing.per_count * context_count
            prob = (quantised_count(ngram) + weight * prob) / (context_count + weight)
        return prob

    return [
        (
            len(token_ngrams),
            sum(counts[ngrams[0]] > 0 for ngrams in token_ngrams),
            sum(
                math.log10((counts[ngrams[0]] + 0.1) / total) for ngrams in token_ngrams
            ),
            sum(math.log10(probability(ngrams)) for ngrams in token_ngrams),
        )
        for token_ngrams in (ngrams_by_token(text, order) for text in texts)
    ]


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(1 << 64, size=(2, 50_000), dtype=np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 1 << 40)
    bloom_filter = bloom.build_filter(keys, counts, 12)
    level_errors = bloom.probe_levels(bloom_filter, keys) - (
        np.floor(np.log2(counts)) + 1
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015
    assert (bloom.probe_levels(bloom_filter, absent_keys) > 0).mean() < 0.015


@pytest.mark.parametrize("order, broadcast_limit", [(2, 1 << 30), (3, 0)])
def test_scores_match_reference_model(spark, configure, order, broadcast_limit):
    configure(BROADCAST_SETTING, broadcast_limit)
    train_texts = [*EDGE_CASE_TEXTS, *(make_prose(n % 20, 80) for n in range(30))]
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 80),
        make_prose(1, 80),
        "never seen",
        LONG_TEXT,
    ]
    model = count_ngrams(documents(spark, enumerate(train_texts)), order, 4000, 5000)
    assert model.n_segments > 3

    rows = [*enumerate(texts[:-1]), (None, texts[-1])]
    actual = rows_of(score_documents(documents(spark, rows), model, common_tokens=500))
    expected = reference_lm_scores(train_texts, texts, order)
    np.testing.assert_allclose(
        [row[1:4] for row in actual], [row[:3] for row in expected], 1e-9
    )
    np.testing.assert_allclose(
        [row[4] for row in actual], [row[3] for row in expected], 1e-5
    )


def test_word_order_affects_held_out_scores(spark, configure):
    rng = random.Random(1)

    def generate_random_walk(n: int) -> list[str]:
        return [
            f"w{position % 300}" for position in np.cumsum(rng.choices([1, 2, 3], k=n))
        ]

    model = count_ngrams(
        documents(spark, [(n, " ".join(generate_random_walk(300))) for n in range(100)])
    )
    words = generate_random_walk(300)
    docs = documents(
        spark, enumerate([" ".join(words), " ".join(rng.sample(words, 300))])
    )
    ordered, shuffled = scores = rows_of(score_documents(docs, model))
    assert ordered[4] > 0.6 * ordered[3] and shuffled[4] < shuffled[3]
    configure(BROADCAST_SETTING, 0)
    assert rows_of(score_documents(docs, model)) == scores


def test_low_fan_out_and_few_common_tokens_preserve_scores_without_shuffling_text(
    spark, monkeypatch
):
    monkeypatch.setattr(runs, "FAN_OUT", 2)
    train_texts = [make_prose(n % 20, 80) for n in range(50)]
    texts = [make_prose(n, 80) for n in range(10, 130)]
    model = count_ngrams(documents(spark, enumerate(train_texts)), 2, 4000, 6000)
    assert model.n_segments > 4
    scored_df = score_documents(
        documents(spark, enumerate(texts)), model, common_tokens=200
    )
    expected = reference_lm_scores(train_texts, texts, 2)
    np.testing.assert_allclose([row[1:] for row in rows_of(scored_df)], expected, 1e-5)
    after_first_shuffle, _, before_first_shuffle = physical_plan(
        scored_df.select("*")
    ).rpartition("Exchange")
    assert "text#" in before_first_shuffle and "text#" not in after_first_shuffle


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = count_ngrams(empty_df)
    assert score_documents(empty_df, model).count() == 0
    (actual,) = rows_of(score_documents(documents(spark, [(1, "two words")]), model))
    assert actual == pytest.approx((1, 3, 0, 0, 0))
