"""Test text statistics against reference counts and robust estimates against known distributions."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cohortscan.llm import quality_rules
from cohortscan.llm.quality_rules import drop_outliers, apply_quality_rules
from cohortscan.llm.robust_covariance import (
    McdEstimator,
    fit_robust_covariance,
    with_distances,
)
from cohortscan.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    split_words,
)
from tests.support import create_df, rows_of


def counted(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(8)
            }
        ),
        len(lines),
        sum(len(word) <= 3 for word in words),
        sum(word != word.lower() for word in words),
        sum(not word.isalpha() for word in words),
        sum(word in words[max(n - 4, 0) : n] for n, word in enumerate(words)),
    )


def test_statistics_match_reference_counts(spark):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        f"{ngram} x {ngram}",
        "x " * 8,
        "x " * 9,
        ngram[2:] * 2,
    ]
    texts.append(f"{LONG_TEXT} {LONG_TEXT[:500]}")
    stats_df = compute_text_statistics(documents(spark, enumerate(texts)).coalesce(1))
    expected = [(n, *counted(text)) for n, text in enumerate(texts)]
    assert rows_of(stats_df.select("doc_id", *COUNT_COLUMNS)) == expected


@pytest.mark.parametrize("block_rows", [300, 10_000])
def test_estimates_are_robust_to_25_percent_outliers(spark, block_rows):
    rng = np.random.default_rng(3)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([10, -5], covariance, 4500)
    # The outliers are in range for each coordinate but far from the inliers' principal axis.
    outliers = rng.normal([13, -7], 0.3, (1500, 2))
    rows = [("g", n, x) for n, x in enumerate([*inliers, *outliers])] + [
        ("g", -1, [0.0, 0.0])
    ] * 9000
    points_df = create_df(spark, "group string, identity bigint, x array<double>", rows)
    points_df = points_df.selectExpr("*", "'all' AS family")
    (estimate,) = fit_robust_covariance(
        points_df, McdEstimator((0.01, 0.01), block_rows=block_rows)
    ).collect()
    whitening = np.reshape(estimate.whitening, (2, 2))
    np.testing.assert_allclose(estimate.centre, [10, -5], atol=0.1)
    np.testing.assert_allclose(
        np.linalg.inv(whitening.T @ whitening), covariance, rtol=0.15
    )


def test_distances_match_exhaustive_search(spark):
    def squared_mahalanobis(subset: np.ndarray, fraction: float) -> np.ndarray:
        # Proportion of variance retained when a bivariate normal is truncated to its central `fraction`.
        variance_ratio = 1 + (1 - fraction) * np.log(1 - fraction) / fraction
        deviations = points - subset.mean(0)
        return variance_ratio * (
            deviations @ np.linalg.inv(np.cov(subset.T, ddof=0)) * deviations
        ).sum(1)

    rng = np.random.default_rng(2)
    points = np.vstack(
        [rng.normal(size=(11, 2)) @ [[2, 1], [0, 0.3]], rng.normal(5, 1, (4, 2))]
    )
    subsets = map(np.array, combinations(points, 9))
    mcd_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    inliers = points[squared_mahalanobis(mcd_subset, 0.6) <= -2 * np.log(0.025)]

    points_df = create_df(spark, "identity bigint, x array<double>", enumerate(points))
    points_df = points_df.selectExpr("*", "'g' AS group", "'all' AS family")
    actual = rows_of(
        with_distances(points_df, McdEstimator((1e-6, 1e-6))).select(
            "identity", "distance"
        )
    )
    expected = np.sqrt(squared_mahalanobis(inliers, 0.975))
    np.testing.assert_allclose(
        [distance for _, distance in actual], expected, rtol=0.01
    )


def test_rejects_multivariate_outlier_with_typical_marginals(spark):
    def make_text(seed: int, capital_rate: float, full_stop_rate: float) -> str:
        rng = random.Random(seed)
        words = re.findall(r"\w+", make_prose(seed, 400))
        cased_words = (
            word.title() if rng.random() < capital_rate else word for word in words
        )
        return " ".join(
            word + "." * (rng.random() < full_stop_rate) for word in cased_words
        )

    # The rates are correlated because shorter sentences mean more capitals and more full stops.
    rates = [(rate, rate) for rate in np.linspace(0.03, 0.4, 300).tolist()] + [
        (0.07, 0.35)
    ]
    docs = documents(
        spark,
        [
            (n, make_text(n, *doc_rates), "en", "web")
            for n, doc_rates in enumerate(rates)
        ],
    )
    result_pdf = apply_quality_rules(docs).toPandas().set_index("doc_id")
    assert list(result_pdf.index[~result_pdf.kept]) == [300]
    for column in ("n_capital_words", "n_signed_words"):
        assert 0.02 < (result_pdf[column] < result_pdf[column][300]).mean() < 0.98


def test_duplicates_get_same_distance_and_threshold_is_inclusive(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "chi2_quantile", lambda *_: 4.0)
    monkeypatch.setattr(
        quality_rules,
        "with_distances",
        lambda points, _: points.selectExpr("*", "2D AS distance"),
    )
    result_df = apply_quality_rules(
        documents(spark, [(n, make_prose(0, 104)) for n in (1, 1, 2)])
    )
    assert rows_of(result_df.select("distance", "kept")) == [(2, True)] * 3


def test_near_duplicate_majority_does_not_skew_baseline(spark):
    clean_rows = [(n, make_prose(n, 150), "en", "web") for n in range(100)]
    # Synthetic spam with a unique suffix on each copy.
    spam = make_prose(999, 150).upper()
    spam_rows = [
        (1000 + n, f"{spam} {make_prose(n, 2)}{n}", "en", "web") for n in range(400)
    ]
    result_df = apply_quality_rules(documents(spark, clean_rows + spam_rows))
    assert rows_of(result_df.where("kept").select("doc_id")) == [
        row[:1] for row in clean_rows
    ]


def test_detects_outliers_per_source(spark):
    def make_table_row(seed: int) -> str:
        return make_prose(seed, 80).replace(" ", " | ")

    valid_rows = [(n, make_prose(n, 20 + 9 * n), "en", "web") for n in range(60)]
    valid_rows += [(100 + n, make_table_row(n), "en", "tables") for n in range(30)]
    valid_rows += [
        (200, LONG_TEXT, "en", "web"),
        (201, make_prose(1, 40), None, None),
        valid_rows[5],
    ]
    valid_rows += [
        (None, make_prose(70, 50), "en", "web"),
        (300, make_table_row(0), "en", "tables"),
    ]
    # Synthetic low-quality rows. Duplicates of one text make up the majority of its source.
    outlier_rows = [
        (300, make_table_row(0), "en", "web"),
        (301, make_prose(2, 90).upper(), "en", "web"),
    ]
    outlier_rows += [
        (400 + n, make_prose(3, 90).replace(" ", "### "), "en", "web")
        for n in range(100)
    ]
    outlier_rows += [
        (302, make_prose(4, 90).replace(" ", "$$$ "), "en", "a source of one text")
    ]
    outlier_rows += [
        (5, None, "en", "web"),
        (None, "", "fr", None),
        (303, "la " * 40, "en", "web"),
    ]
    docs = documents(spark, valid_rows + outlier_rows)
    filtered_df = drop_outliers(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(valid_rows)


def test_base_rule_boundary_values(spark):
    def make_numbered_words(start: int, stop: int) -> str:
        return " ".join(f"w{n}" for n in range(start, stop))

    repeated_text = f"{make_numbered_words(0, 9)} {make_numbered_words(0, 9)}"
    texts = [make_numbered_words(0, 19), make_numbered_words(0, 20)]
    texts += [
        f"{repeated_text} {make_numbered_words(10, 10 + n_extra)}"
        for n_extra in (41, 42)
    ]
    result_df = apply_quality_rules(
        documents(spark, [(n, t, "en", str(n)) for n, t in enumerate(texts)])
    )
    actual = rows_of(
        result_df.selectExpr("doc_id", "base_failed", "distance IS NULL", "NOT kept")
    )
    assert actual == [(n, *[n % 2 == 0] * 3) for n in range(4)]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
