"""Test the ordinal classifier's likelihood, training data sampling, and held-out accuracy."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cohortscan.llm import quality_classifier as classifier
from cohortscan.llm.corpus import read_table
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    split_words,
)
from tests.support import data_dir, create_df, physical_plan, rows_of

RATINGS_SCHEMA = "doc_id bigint, grade double"
GRADE_KEYWORDS = {1: "dreadful", 2: "mediocre", 4: "", 5: "splendid"}


def make_review(seed: int, grade: int) -> str:
    return f"{make_prose(seed, 40)} {GRADE_KEYWORDS[grade]}"


def test_gradients_match_finite_differences():
    def loss(params: np.ndarray) -> float:
        tail_probs = 1 / (
            1 + np.exp(np.r_[-np.inf, params[5:], np.inf] - params[:5, None])
        )
        return -np.log(
            tail_probs[range(5), levels] - tail_probs[range(5), levels + 1]
        ).sum()

    levels = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -2, 4, 1, 0, -1, 0.5, 2])
    numeric = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    analytic = classifier.likelihood_gradients(params[:5], levels, params[5:])
    np.testing.assert_allclose(np.concatenate(analytic), numeric, atol=1e-6)


def test_learns_four_ordinal_grades(spark):
    ratings = [(n, list(GRADE_KEYWORDS)[n % 4]) for n in range(400)]
    docs = documents(
        spark, [(n, make_review(n, grade)) for n, grade in ratings * 2] + [(900, None)]
    )
    edge_cases = [(None, 1), (5, None), (6, float("nan")), (777, 3), (900, 4), (0, 5)]
    model = classifier.train(
        docs, create_df(spark, RATINGS_SCHEMA, ratings + edge_cases)
    )
    assert model.grades.tolist() == list(GRADE_KEYWORDS)
    assert (np.diff(model.thresholds) > 0).all()
    assert (np.diff(model.tails(pa.array(["", LONG_TEXT]))) <= 0).all()

    held_out = [(grade, make_review(1000 + grade, grade)) for grade in GRADE_KEYWORDS]
    rows = held_out + [(None, text) for text in [*EDGE_CASE_TEXTS, LONG_TEXT]]
    graded_df = classifier.grade_documents(documents(spark, rows), model, min_grade=4)
    actual = rows_of(graded_df)
    assert [(round(row[1]), row[3]) for row in actual[:4]] == [
        (g, g >= 4) for g in GRADE_KEYWORDS
    ]
    assert len(actual) == len(rows) and all(
        1 <= row[1] <= 5 and 0 <= row[2] <= 1 for row in actual
    )

    duplicated_df = documents(spark, held_out * 2)
    filtered_df = classifier.drop_low_grades(duplicated_df, model, min_grade=4)
    assert filtered_df.columns == duplicated_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {4: 2, 5: 2}
    minimal_df = classifier.drop_low_grades(
        create_df(spark, "doc_id int, text string", held_out), model, 4
    )
    assert physical_plan(minimal_df).count("ArrowEvalPython") == 1


def test_held_out_accuracy_on_supplied_labels(spark):
    docs, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    ratings_df = classifier.grades_from_flags(labels_df)
    model = classifier.train(docs, ratings_df.where("doc_id % 4 != 0"))
    held_out_df = classifier.grade_documents(
        docs.where("doc_id % 4 = 0"), model, min_grade=2
    )
    predictions_pdf = held_out_df.join(ratings_df, "doc_id").toPandas()
    keep_rates = predictions_pdf.groupby("grade").kept.mean()
    assert keep_rates[0] < 0.05 and keep_rates[1] < 0.05 and keep_rates[2] > 0.99
    assert (
        predictions_pdf.groupby("grade").expected_grade.mean().is_monotonic_increasing
    )


def fit_classifier(texts: list[str], grades: list[int]) -> classifier.QualityModel:
    config = classifier.TrainingConfig()
    batch = pa.record_batch(
        {"ticket": range(len(texts)), "grade": grades, "text": texts}
    )
    examples = pa.Table.from_batches(
        classifier._featurize_batches(config.hash_bits, [batch])
    )
    return classifier.fit(examples, config)


def reference_features(text: str, hash_bits: int) -> np.ndarray:
    """Compute a text's dense feature vector one word at a time."""
    words = split_words(text)
    half = 1 << hash_bits - 1
    counts = np.zeros(1 << hash_bits)
    for prev_word, word in zip([None, *words], words):
        stripped = word.strip(string.punctuation)
        shape_flags = (
            stripped.isalpha(),
            stripped.isupper(),
            stripped.isdigit(),
            word == prev_word,
        )
        counts[
            16 * min(len(word) - len(stripped), 3) + np.dot(shape_flags, [8, 4, 2, 1])
        ] += 1
        counts[64 + xxh64_intdigest(stripped.lower()[:4].encode()) % (half - 64)] += 1
        counts[half + xxh64_intdigest(stripped.lower().encode()) % half] += 1
    shape_counts, stem_counts, word_counts = np.split(counts, [64, half])
    return np.hstack(
        [
            8 * shape_counts / len(words),
            np.sqrt(100 * stem_counts / (len(words) + 20)),
            word_counts > 0,
        ]
    )


def test_unpenalised_fit_matches_dense_reference():
    rng = np.random.default_rng(0)
    vocabulary = ["good", "Good!", "BAD", "bad", "(so)", "42"]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 9))) for _ in range(400)]
    latent_scores = np.array([text.count("ood") - text.count("BAD") for text in texts])
    grades = np.digitize(latent_scores + rng.logistic(size=400), [0, 1.5])
    x = np.array([reference_features(text, 8) for text in texts])

    # Fit by Fisher scoring. The parameter vector holds the weights followed by the two thresholds.
    design = np.stack(
        [np.hstack([x, np.tile(-unit, (400, 1))]) for unit in np.eye(2)], 1
    )
    params = np.append(np.zeros(256), [0, 1])
    for _ in range(25):
        tail_probs = 1 / (1 + np.exp(-design @ params))
        class_probs = -np.diff(tail_probs, prepend=1, append=0).ravel()
        jacobian = -np.diff(
            design * (tail_probs * (1 - tail_probs))[..., None],
            axis=1,
            prepend=0,
            append=0,
        )
        weighted_jacobian = jacobian.reshape(1200, -1) / np.sqrt(class_probs)[:, None]
        params += np.linalg.lstsq(
            weighted_jacobian, np.eye(3)[grades].ravel() / np.sqrt(class_probs), 1e-9
        )[0]

    batch = pa.record_batch({"ticket": range(400), "grade": grades, "text": texts})
    config = classifier.TrainingConfig(hash_bits=8, evidence=1e-6, steps=600)
    model = classifier.fit(
        pa.Table.from_batches(classifier._featurize_batches(8, [batch])), config
    )
    actual = model.tails(pa.array(texts))[:, 1:]
    recomputed_tail_probs = 1 / (
        1 + np.exp(model.thresholds - (x @ model.weights)[:, None])
    )
    np.testing.assert_allclose(actual, recomputed_tail_probs, atol=1e-5)
    np.testing.assert_allclose(actual, tail_probs, atol=0.02)


def test_tail_probability_threshold_is_inclusive(spark):
    uniform_model = classifier.QualityModel(
        np.array([0.0, 1.0]), np.zeros(1), np.zeros(1 << 8)
    )
    docs = documents(spark, [(1, "text")])
    assert rows_of(classifier.grade_documents(docs, uniform_model, 1)) == [
        (1, 0.5, 0.5, True)
    ]
    assert classifier.drop_low_grades(docs, uniform_model, 1).count() == 1


def test_rare_keyword_determines_grade_of_long_text():
    grades = [int(n % 25 > 0) for n in range(300)]
    texts = [
        make_prose(n, 30 + n) + " dreadful" * (1 - grade)
        for n, grade in enumerate(grades)
    ]
    tail_probs = fit_classifier(texts, grades).tails(
        pa.array([LONG_TEXT, f"{LONG_TEXT} dreadful"])
    )
    assert tail_probs[0, 1] > 0.9 and tail_probs[1, 1] < 0.1


def test_random_labels_produce_few_nonzero_weights():
    grades = np.random.default_rng(0).integers(0, 3, 600).tolist()
    model = fit_classifier([make_prose(n, 80) for n in range(600)], grades)
    assert np.count_nonzero(model.weights) <= 2
    np.testing.assert_allclose(
        model.tails(pa.array([make_prose(999, 80)]))[0], [1, 2 / 3, 1 / 3], 0.2
    )


def test_null_and_blank_texts_get_lowest_grade(spark):
    lenient_model = classifier.QualityModel(
        np.array([1.0, 2.0]), np.array([-5.0]), np.zeros(1 << 8)
    )
    graded_df = classifier.grade_documents(
        documents(spark, enumerate([None, "", " \n"])), lenient_model, 2
    )
    assert rows_of(graded_df) == [(n, 1, 0, False) for n in range(3)]
    assert not fit_classifier(["", " "], [0, 1]).weights.any()


def test_training_sample_respects_size_limits(spark):
    docs = documents(spark, [(n, make_prose(n, 30)) for n in range(100)])
    ratings_df = create_df(spark, RATINGS_SCHEMA, [(n, n % 2) for n in range(100)])
    assert (
        len(
            classifier._sample_training_examples(
                docs, ratings_df, classifier.TrainingConfig(max_examples=10)
            )
        )
        == 10
    )
    sample = classifier._sample_training_examples(
        docs, ratings_df, classifier.TrainingConfig(max_features=1000)
    )
    assert 900 < sum(sample["n"].to_pylist()) <= 1000


@pytest.mark.parametrize("rated", [[], [(1, 0), (2, 0)]])
def test_keeps_all_documents_with_fewer_than_two_distinct_grades(spark, rated):
    docs = documents(spark, [(1, "one"), (2, None)])
    model = classifier.train(docs, create_df(spark, RATINGS_SCHEMA, rated))
    assert rows_of(classifier.grade_documents(docs, model, 1)) == [
        (n, None, None, True) for n in (1, 2)
    ]
    assert classifier.drop_low_grades(docs, model, 1).count() == 2


def test_empty_input_returns_no_grades(spark):
    model = classifier.QualityModel(np.array([0.0, 1.0]), np.zeros(1), np.zeros(1 << 8))
    assert classifier.grade_documents(documents(spark, []), model, 1).collect() == []
