"""Test the CNN toxicity classifier against a reference implementation and on held-out texts.

The texts and their toxic words are synthetic.
"""

import random
import zlib
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortscan.llm import jobs, text_cnn, toxicity
from cohortscan.llm.text_cnn import CnnConfig, Encoded, TextCnn
from cohortscan.llm.toxicity import ToxicityModel, TrainingConfig
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    split_words,
)
from tests.support import data_dir, create_df, physical_plan, rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["grumpkin", "snorfle", "blatwurst"]


def planted(seed: int, phrase: str, n_words: int = 60) -> str:
    words = make_prose(seed, n_words).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), phrase)
    return " ".join(words)


def example(seed: int) -> tuple[str, int]:
    is_toxic = seed % 4 == 0
    return (
        planted(seed, TOXIC_WORDS[seed % 3]) if is_toxic else make_prose(seed, 60)
    ), int(is_toxic)


def random_network(encoded: Encoded, peaks: int) -> TextCnn:
    normal = np.random.default_rng(0).normal
    keys = np.unique(encoded.pieces)[::2]
    vectors = np.vstack([normal(size=(len(keys), 4)), np.zeros(4)])
    filters = (
        normal(size=(3, 6, 4)) * (np.arange(3)[:, None] < [1, 1, 2, 2, 3, 3])[..., None]
    )
    biases = normal(size=6)
    output_weights = normal(size=6 * peaks) / 20
    return TextCnn(keys, vectors, filters, biases, output_weights, np.array(0.3))


def reference_log_odds(network: TextCnn, text: str) -> float:
    """Compute the log-odds of a single text with a naive sliding-window convolution."""
    vector_by_key = dict(zip(network.keys.tolist(), network.vectors))
    vocab = sorted(set(split_words(text)))
    pieces = dict(
        zip(vocab, Encoded.of(pa.array(vocab, pa.string()), 1).pieces.tolist())
    )
    embeddings = [
        sum(vector_by_key.get(key, np.zeros(4)) for key in pieces[w])
        for w in split_words(text)
    ]
    padded = [np.zeros(4)] * 2 + embeddings + [np.zeros(4)] * 3
    conv_outputs = [
        sum(network.filters[lag] @ padded[end - lag] for lag in range(3))
        for end in range(2, len(padded))
    ]
    pooled = [
        np.max(window, 0)
        for window in batched(conv_outputs, text_cnn.POOL_WINDOW_WORDS)
    ]
    ranked = np.maximum(np.sort(pooled, 0)[::-1] + network.biases, 0)
    return sum(map(np.dot, ranked, network.output.reshape(-1, 6))) + network.offset


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts, labels = zip(*map(example, range(300)))
    doc_rows = [(n, text, "en" if n % 50 > 1 else "fr") for n, text in enumerate(texts)]
    label_rows = [*enumerate(labels), (0, 0), (None, 1), (1, None), (2, 7), (999, 1)]
    return toxicity.train(
        documents(spark, doc_rows + doc_rows[:5]),
        create_df(spark, LABELS_SCHEMA, label_rows),
    )


@pytest.mark.parametrize("peaks", [1, 3])
def test_log_odds_match_reference_including_long_texts(peaks):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        make_prose(1, 20_000),
        make_prose(2, 30),
    ]
    encoded = Encoded.of(pa.array(texts), 3)
    network = random_network(encoded, peaks)
    expected = [reference_log_odds(network, text) for text in texts]
    np.testing.assert_allclose(network.log_odds(encoded), expected, atol=1e-5)


@pytest.mark.parametrize("peaks, n_words", [(1, 6), (3, 6), (3, 40)])
def test_gradients_match_finite_differences(peaks, n_words):
    texts = [make_prose(seed, n_words) for seed in range(4)]
    labels = np.array([0, 1, 1, 0])
    encoded = Encoded.of(pa.array(texts), 3)
    network = random_network(encoded, peaks)

    def loss(candidate: TextCnn) -> float:
        log_odds = np.array([reference_log_odds(candidate, text) for text in texts])
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    rows = network.rows_of(encoded.pieces)[encoded.words]
    grads = text_cnn.gradients(network, rows, encoded.starts, labels)
    for name in TextCnn._fields[1:]:
        weights = getattr(network, name)
        perturbation = (
            1e-7 * np.random.default_rng(1).normal(size=weights.shape) * (weights != 0)
        )
        loss_delta = loss(network._replace(**{name: weights + perturbation})) - loss(
            network
        )
        weight_delta = (
            perturbation[grads.touched] if name == "vectors" else perturbation
        )
        assert loss_delta == pytest.approx(
            np.sum(getattr(grads, name) * weight_delta), rel=1e-4
        ), name


def test_wide_filters_learn_word_order():
    labels = np.arange(600) % 2
    texts = [
        planted(n, ["weed pond", "pond weed"][label], 8)
        for n, label in enumerate(labels)
    ]
    encoded = Encoded.of(pa.array(texts), 3)
    network = text_cnn.fit(encoded.take(range(400)), labels[:400], CnnConfig(steps=600))
    assert ((network.log_odds(encoded)[400:] > 0) == labels[400:]).mean() > 0.95


def accuracy_on_repeated_use(peaks: int, one_in: int) -> float:
    """Return held-out accuracy when toxic texts use a word three times and some clean texts once.

    A clean text contains the word if its index is a multiple of ``one_in``.
    """
    labels, texts = np.arange(600) % 2, []
    for n, is_toxic in enumerate(labels):
        prefix = (
            planted(n, "snorfle", 20)
            if is_toxic or n % one_in == 0
            else make_prose(n, 21)
        )
        texts.append(
            [" ", " x y snorfle y x "][is_toxic].join(
                [prefix, *[make_prose(n + 600, 20)] * 2]
            )
        )
    encoded = Encoded.of(pa.array(texts), 3)
    config = CnnConfig(widths=(1,), peaks=peaks, min_texts=250, word_dropout=0)
    network = text_cnn.fit(encoded.take(range(400)), labels[:400], config)
    return ((network.log_odds(encoded)[400:] > 0) == labels[400:]).mean()


def test_k_max_pooling_distinguishes_single_from_repeated_word_use():
    assert accuracy_on_repeated_use(1, one_in=3) < 0.85
    assert accuracy_on_repeated_use(4, one_in=3) > 0.95


@pytest.mark.xfail(
    reason="training starts from the words that toxic texts have more often"
)
def test_detects_repeated_use_of_word_present_in_every_text():
    assert accuracy_on_repeated_use(4, one_in=1) > 0.95


def test_classifies_held_out_texts_and_long_text_ending_in_toxic_word(spark, model):
    texts, labels = zip(*map(example, range(1000, 1100)))
    texts, labels = [*texts, LONG_TEXT, f"{LONG_TEXT} “GRUMPKINS!”"], [*labels, 0, 1]
    docs_df = documents(spark, [(n, text, "en") for n, text in enumerate(texts)])
    scored_df = toxicity.score_documents(docs_df, model).selectExpr(
        "doc_id", "score >= 0.5", "flagged"
    )
    assert rows_of(scored_df) == [(n, label, label) for n, label in enumerate(labels)]


def test_edge_case_and_duplicate_rows_are_each_scored_on_text_only(spark, model):
    languages = ("en", "xx", None, None)
    rows = [
        (n, text, lang) for n, text in enumerate(EDGE_CASE_TEXTS) for lang in languages
    ]
    actual = rows_of(
        toxicity.score_documents(documents(spark, [*rows, (None, "")]), model)
    )
    assert len(actual) == len(rows) + 1 and all(0 < row[1] < 0.5 for row in actual)
    scores = np.reshape([row[1] for row in actual[:-1]], (-1, 4))
    np.testing.assert_allclose(scores.T, [scores[:, 0]] * 4, rtol=1e-5)
    assert scores[0, 0] == pytest.approx(scores[1, 0])


def test_thresholds_are_per_language_and_inclusive(spark, model):
    assert list(model.thresholds) == ["en"]
    docs_df = documents(
        spark, [(n, "text", lang) for n, lang in enumerate(["en", "de", "xx", None])]
    )
    scored_df = toxicity.score_documents(
        docs_df, ToxicityModel(None, 0.25, {"en": 0.25, "de": 0.5}, 0.125)
    )
    expected = [(0.25, True), (0.5, False), (0.125, True), (0.125, True)]
    assert [row[2:] for row in rows_of(scored_df)] == expected


def test_drop_toxic_filters_each_row_by_text_and_preserves_columns(spark, model):
    clean_texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    docs_df = documents(
        spark,
        [(n, text) for n in (7, 7, None) for text in [*clean_texts, example(0)[0]]],
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert rows_of(filtered_df) == [
        row for row in rows_of(docs_df) if row[1] in clean_texts
    ]
    assert toxicity.drop_toxic(docs_df.limit(0), model).count() == 0


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, out_dir):
    texts = pa.array([example(seed)[0] for seed in range(8)])
    for index, original in enumerate([model, ToxicityModel(None, 0.25, {}, 0.5)]):
        toxicity.save_model(spark, original, path := f"{out_dir}/{index}.npz")
        loaded = toxicity.load_model(spark, path)
        assert (
            loaded[1:] == original[1:]
            and (loaded.scores(texts) == original.scores(texts)).all()
        )
    with pytest.raises(FileExistsError):
        toxicity.save_model(spark, model, path)


def test_best_threshold_maximises_f_score():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 200)
    log_odds = np.round(rng.normal(labels), 1)
    weights = np.where(labels, 0.5, 2.0)

    def f_score(threshold: float) -> float:
        flagged = log_odds >= threshold
        return (
            2
            * weights[flagged]
            @ labels[flagged]
            / (weights @ labels + weights[flagged].sum())
        )

    assert f_score(toxicity.find_best_threshold(log_odds, labels, weights)) == max(
        map(f_score, log_odds)
    )


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(size=20_000)
    labels = (rng.random(20_000) < text_cnn.logistic(3 * log_odds - 1)).astype(int)
    coefficients = toxicity.fit_platt_scaling(log_odds, labels, np.ones(20_000))
    np.testing.assert_allclose(coefficients, [3, -1], atol=0.1)


def test_training_sample_respects_per_class_row_and_byte_limits(spark, monkeypatch):
    samples = []
    stub_result = (ToxicityModel(None, 0.5, {}, 0.5), None)
    monkeypatch.setattr(
        toxicity, "fit", lambda sample, *_: samples.append(sample) or stub_result
    )
    docs_df = documents(
        spark, [(n, "x" * [10, 100, 10, 9000][n % 4]) for n in range(100)]
    )
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100)])
    toxicity.train(
        docs_df, labels_df, TrainingConfig(max_per_class=20, max_bytes_per_class=500)
    )
    assert np.bincount(samples[0]["label"]).tolist() == [20, 5]


def test_language_underrepresented_in_sample_gets_own_threshold(spark):
    texts, labels = zip(*map(example, range(600)))
    docs_df = documents(
        spark, [(n, text, "fr" if n < 40 else "en") for n, text in enumerate(texts)]
    )
    model = toxicity.train(
        docs_df,
        create_df(spark, LABELS_SCHEMA, enumerate(labels)),
        TrainingConfig(max_per_class=19),
    )
    assert list(model.thresholds) == ["en", "fr"]


def test_recalibration_gives_optimal_thresholds_and_correct_metrics_per_language(
    spark, model
):
    # In French, only texts with many toxic words are labelled toxic.
    texts = [
        planted(n, " ".join(TOXIC_WORDS * 9 if n % 3 == 2 else TOXIC_WORDS[: n % 3]))
        for n in range(126)
    ]
    languages = np.array(["en"] * 60 + ["fr"] * 60 + ["xx", None] * 3)
    labels = np.arange(126) % 3 > (languages == "fr")
    rows = list(zip(range(126), texts, languages))
    docs_df = documents(spark, rows + rows[:9])
    labels_df = create_df(spark, LABELS_SCHEMA, enumerate(labels.astype(int)))
    recalibrated = toxicity.recalibrate(docs_df, labels_df, model)
    scores = model.scores(pa.array(texts))
    assert list(recalibrated.thresholds) == ["en", "fr"]
    assert recalibrated.thresholds["en"] < recalibrated.thresholds["fr"]
    report = rows_of(toxicity.evaluate(docs_df, labels_df, recalibrated))
    assert [row[0] for row in report] == ["en", "fr", "xx", None]
    for language, threshold, *counts, precision, recall in report:
        lang_scores, is_toxic = (
            scores[languages == language],
            labels[languages == language],
        )
        flagged = lang_scores >= threshold
        assert counts == [
            len(lang_scores),
            is_toxic.sum(),
            flagged.sum(),
            is_toxic[flagged].sum(),
        ]
        if language in recalibrated.thresholds:
            best_f_score = max(
                2
                * is_toxic[lang_scores >= x].sum()
                / (is_toxic.sum() + (lang_scores >= x).sum())
                for x in lang_scores
            )
            assert 2 / (1 / precision + 1 / recall) == pytest.approx(best_f_score)


def test_train_handles_empty_labels_or_documents(spark):
    docs_df = documents(spark, [(1, "text")])
    no_labels_model = toxicity.train(docs_df, create_df(spark, LABELS_SCHEMA, []))
    assert rows_of(toxicity.score_documents(docs_df, no_labels_model)) == [
        (1, 0.25, 0.5, False)
    ]
    no_docs_model = toxicity.train(
        docs_df.limit(0), create_df(spark, LABELS_SCHEMA, [(1, 1)])
    )
    assert toxicity.score_documents(docs_df.limit(0), no_docs_model).count() == 0


def test_job_is_accurate_on_held_out_labels_without_shuffle(spark):
    folder = data_dir("sf0.1")
    scored_df = jobs.toxicity_scores(spark, folder)
    assert "Exchange" not in physical_plan(scored_df)
    results = scored_df.toPandas().merge(
        pq.read_table(f"{folder}/labels.parquet").to_pandas()
    )
    assert (
        results.held_out == [zlib.crc32(b"%d" % n) % 5 == 0 for n in results.doc_id]
    ).all()
    for prediction_col in ("predicted", "flagged"):
        positive_rates = (
            results[results.held_out].groupby("toxic")[prediction_col].mean()
        )
        assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
