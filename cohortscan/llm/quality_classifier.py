"""A quality classifier for graded ratings: ordinal regression on hashed text (McCullagh 1980).

A single weight vector maps a text to a score, and ordered thresholds map the score to a grade:
P(grade above the k-th) = logistic(score - threshold k). The model is fitted on a bounded sample of
rated documents and then applied to every document without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.batches import (
    Batches,
    Words,
    hash_strings,
    list_lengths,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from cohortscan.llm.corpus import doc_id, sanitize_text
from cohortscan.sources.scratch import materialize

_STEM_CHARS = 4
# Scale of word-shape frequency features relative to binary word-presence features.
_SHARE_SCALE = 8.0
# Added to the word count so that a single occurrence doesn't yield a high rate in a very short text.
_SMOOTHING_WORDS = 20
_N_FORMS = 64
# Below any threshold, so empty texts get the lowest grade.
_EMPTY_TEXT_SCORE = -1e9
_ROWS_PER_BATCH = 512
# Added to the gradient variance so that features seen in only one or two texts aren't selected.
_VARIANCE_SMOOTHING = 0.25
# Weight magnitude at which the L1 penalty is half that of a zero weight.
_ESTABLISHED = 0.2
_MOMENTUM = 0.7
_INITIAL_WORKING_SET_SIZE = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample has at most ``max_examples`` rated documents, selected by a hash of their id, and at
    most ``max_features`` non-zero features in total, at eight bytes each. Sampled texts are not
    truncated.

    A feature gets a non-zero weight once its gradient is ``evidence`` standard errors from zero.
    Features are reselected in each of the ``rounds``, and then fitted in ``steps`` gradient steps.
    """

    max_examples: int = 20_000
    max_features: int = 8_000_000
    hash_bits: int = 20
    evidence: float = 3.5
    rounds: int = 10
    steps: int = 50
    rate: float = 2.0
    seed: int = 0


class QualityModel(NamedTuple):
    """The grades seen in training, the ascending thresholds between them, and the shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.StringArray) -> np.ndarray:
        """Return, for each text and grade, the probability of that grade or a higher one."""
        offsets, indices, values = extract_hashed_features(
            texts, len(self.weights).bit_length() - 1
        )
        row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        scores = np.bincount(row_ids, self.weights[indices] * values, len(texts))
        scores = np.where(np.diff(offsets) > 0, scores, _EMPTY_TEXT_SCORE)
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(value / 2)


def extract_hashed_features(
    texts: pa.StringArray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR format: row offsets, feature indices (slots) and values.

    Word features are binary, so an informative word has the same effect in a long text. Stems use
    the square root of their rate per hundred words, since a long text contains nearly all of them
    by chance. Word shapes (case, punctuation, repetition of the previous word) use their relative
    frequency. Shapes occupy the first indices, stems the rest of the lower half, and words the
    upper half.
    """
    words = Words.of(texts)
    vocabulary, codes = words.encoded()
    stripped = pc.ascii_trim(vocabulary, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    normalized = pc.utf8_lower(stripped)
    punctuation_counts = pc.subtract(
        pc.binary_length(vocabulary), pc.binary_length(stripped)
    ).to_numpy()
    word_shapes = np.minimum(punctuation_counts, 3)
    for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_digit):
        word_shapes = 2 * word_shapes + predicate(stripped).to_numpy(
            zero_copy_only=False
        )
    is_repeat = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(words.row, prepend=-1) == 0
    )
    half = 1 << bits - 1

    def hash_to_indices(terms: pa.StringArray, low: int, high: int) -> np.ndarray:
        return (low + hash_strings(terms) % (high - low)).astype(np.int64)[codes]

    stem_indices = hash_to_indices(
        pc.utf8_slice_codeunits(normalized, 0, _STEM_CHARS), _N_FORMS, half
    )
    feature_groups = (
        2 * word_shapes[codes] + is_repeat,
        stem_indices,
        hash_to_indices(normalized, half, 2 * half),
    )
    keys = np.concatenate([words.row << bits | indices for indices in feature_groups])
    keys, counts = np.unique(keys, return_counts=True)
    row_ids = keys >> bits
    indices = keys & ((1 << bits) - 1)
    n_words = words.per_row[row_ids]
    frequencies = _SHARE_SCALE * counts / n_words
    rates = np.sqrt(100 * counts / (n_words + _SMOOTHING_WORDS))
    values = np.select([indices < _N_FORMS, indices < half], [frequencies, rates], 1)
    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    return offsets, indices.astype(np.int32), values.astype(np.float32)


def _featurize_batches(bits: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        offsets, *features = extract_hashed_features(batch["text"], bits)
        indices, values = (
            pa.ListArray.from_arrays(offsets, array) for array in features
        )
        columns = {"ticket": batch["ticket"], "grade": batch["grade"]}
        yield pa.record_batch(
            columns | {"n": np.diff(offsets), "slots": indices, "values": values}
        )


def _sample_training_examples(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig
) -> pa.Table:
    valid_ratings = ratings.select(doc_id(), F.expr("double(grade) AS grade")).dropna()
    sampled_ratings = (
        valid_ratings.groupBy("doc_id")
        .agg(F.expr("min(grade) AS grade"))
        .withColumn("ticket", F.xxhash64("doc_id", F.lit(config.seed)))
        .orderBy("ticket")
        .limit(config.max_examples)
    )
    texts = docs.select(doc_id(), sanitize_text()).join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    texts = texts.groupBy("ticket", "grade").agg(F.expr("max(text) AS text"))
    schema = (
        "ticket bigint, grade double, n bigint, slots array<int>, values array<float>"
    )
    examples = materialize(
        texts.mapInArrow(partial(_featurize_batches, config.hash_bits), schema)
    )
    feature_counts = examples.select("ticket", "n").toArrow().sort_by("ticket")
    over_budget_keys = feature_counts["ticket"].filter(
        np.cumsum(feature_counts["n"]) > config.max_features
    )
    if len(over_budget_keys):
        examples = examples.filter(F.col("ticket") < over_budget_keys[0].as_py())
    return examples.toArrow()


def _iter_sparse_features(
    examples: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row ids, indices and values of the non-zero features, one batch at a time."""
    row_offset = 0
    for batch in examples.to_batches(_ROWS_PER_BATCH):
        row_ids = np.arange(row_offset, row_offset + len(batch), dtype=np.int32)
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("slots", "values")
        )
        yield np.repeat(row_ids, list_lengths(batch["slots"])), indices, values
        row_offset += len(batch)


def _sum_by_slot(
    examples: pa.Table, row_weights: np.ndarray, bits: int, power: int = 1
) -> np.ndarray:
    """Sum each feature's values raised to ``power``, weighted by ``row_weights``."""
    sums = np.zeros(1 << bits)
    for row_ids, indices, values in _iter_sparse_features(examples):
        np.add.at(sums, indices, row_weights[row_ids] * values**power)
    return sums


class _FeatureSubset:
    """The training sample restricted to selected features, which makes gradient steps cheap."""

    def __init__(self, examples: pa.Table, level: np.ndarray, feature_mask: np.ndarray):
        chunks = (
            [column[feature_mask[chunk[1]]] for column in chunk]
            for chunk in _iter_sparse_features(examples)
        )
        self._row, indices, self._values = map(np.concatenate, zip(*chunks))
        self._place = np.flatnonzero(feature_mask).searchsorted(indices)
        self._level = level

    def gradients(
        self, weights: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the negative log-likelihood gradients for the scores, weights and thresholds."""
        scores = np.bincount(
            self._row, weights[self._place] * self._values, len(self._level)
        )
        score_grad, threshold_grad = likelihood_gradients(
            scores, self._level, thresholds
        )
        weight_grad = np.bincount(
            self._place, score_grad[self._row] * self._values, len(weights)
        )
        return score_grad, weight_grad, threshold_grad

    def descend(
        self,
        weights: np.ndarray,
        thresholds: np.ndarray,
        penalties: np.ndarray,
        config: TrainingConfig,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Optimize the weights and thresholds using proximal AdaGrad with momentum."""
        velocity, squared_grad_sum = np.zeros((2, len(weights) + len(thresholds)))
        margins = 1e-3 * np.arange(len(thresholds))
        for _ in range(config.steps):
            gradient = np.concatenate(self.gradients(weights, thresholds)[1:])
            velocity += (1 - _MOMENTUM) * (gradient - velocity)
            squared_grad_sum += gradient**2
            step = config.rate / (1 + np.sqrt(squared_grad_sum))
            raw_weights, raw_thresholds = np.split(
                np.append(weights, thresholds) - step * velocity, [len(weights)]
            )
            weights = np.sign(raw_weights) * np.maximum(
                np.abs(raw_weights) - step[: len(raw_weights)] * penalties, 0
            )
            thresholds = np.maximum.accumulate(raw_thresholds - margins) + margins
        return weights, thresholds


def _select_working_set(active: np.ndarray, gradient_ratio: np.ndarray) -> np.ndarray:
    """Select the active features plus the top candidates whose gradient exceeds their penalty.

    Most weaker candidates are merely correlated with these. The rest are added in later rounds, as
    the working set doubles.
    """
    candidates = np.flatnonzero(~active & (gradient_ratio > 1))
    mask = active.copy()
    mask[
        candidates[
            np.argsort(-gradient_ratio[candidates])[
                : max(_INITIAL_WORKING_SET_SIZE, active.sum())
            ]
        ]
    ] = True
    return mask


def fit(examples: pa.Table, config: TrainingConfig) -> QualityModel:
    """Maximize the likelihood under a reweighted L1 penalty (Candès, Wakin and Boyd 2008).

    Each feature's penalty scales with its gradient's standard error, so a rare, informative word is
    selected as readily as a common one. The penalty then decays as the weight grows, so that such a
    word can determine a grade on its own.
    """
    grades, level = np.unique(examples["grade"], return_inverse=True)
    cumulative_counts = np.cumsum(np.bincount(level))[:-1]
    thresholds = np.log(cumulative_counts / (len(level) - cumulative_counts))
    weights = np.zeros(1 << config.hash_bits)
    squared_norms = _sum_by_slot(
        examples, np.ones(len(level)), config.hash_bits, power=2
    )
    residuals, _ = likelihood_gradients(np.zeros(len(level)), level, thresholds)
    for _ in range(config.rounds):
        std_errors = np.sqrt(
            squared_norms * np.mean(residuals**2) + _VARIANCE_SMOOTHING
        )
        penalties = config.evidence * std_errors / (1 + np.abs(weights) / _ESTABLISHED)
        gradient = _sum_by_slot(examples, residuals, config.hash_bits)
        feature_mask = _select_working_set(weights != 0, np.abs(gradient) / penalties)
        subset = _FeatureSubset(examples, level, feature_mask)
        params = subset.descend(
            weights[feature_mask], thresholds, penalties[feature_mask], config
        )
        weights[feature_mask], thresholds = params
        residuals = subset.gradients(*params)[0]
    return QualityModel(grades, thresholds, weights.astype(np.float32))


def likelihood_gradients(
    scores: np.ndarray, level: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients for the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    low, high = bounds[level], bounds[level + 1]
    prob_below = _sigmoid(low - scores)
    prob_above = _sigmoid(scores - high)
    gap_term = 1 / np.expm1(np.minimum(high - low, 700))
    bound_grad = np.bincount(level, prob_below + gap_term, len(bounds))
    bound_grad -= np.bincount(level + 1, prob_above + gap_term, len(bounds))
    return prob_above - prob_below, bound_grad[1:-1]


def train(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel | None:
    """Train a model on the documents with a numeric ``grade`` in ``ratings``, joined on ``doc_id``.

    Ratings with a null or with no matching document are ignored. A document with multiple ratings
    uses its lowest grade, and duplicate documents count once. Returns None if the sample has fewer
    than two distinct grades.
    """
    examples = _sample_training_examples(docs, ratings, config)
    return fit(examples, config) if len(examples["grade"].unique()) > 1 else None


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Convert ``quality`` and ``toxic`` flags to grades: 0 is low quality, 1 toxic prose, 2 clean."""
    grade_expr = (
        "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END AS grade"
    )
    return labels.selectExpr("doc_id", grade_expr)


def _build_prediction_column(
    docs: DataFrame, model: QualityModel | None, min_grade: float
) -> Column:
    schema = "expected_grade double, tail_probability double"
    if model is None:
        return F.lit(None).cast(f"struct<{schema}>")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        tail_probs = np.concatenate(
            [local_model.tails(batch["text"]) for batch in batches]
        )
        expected_grade = tail_probs @ np.diff(local_model.grades, prepend=0)
        min_grade_prob = tail_probs[:, local_model.grades >= min_grade].max(
            1, initial=0
        )
        field_names = ["expected_grade", "tail_probability"]
        return pa.StructArray.from_arrays([expected_grade, min_grade_prob], field_names)

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into a filter and run it twice.
    return predict.asNondeterministic()(sanitize_text())


def grade_documents(
    docs: DataFrame,
    model: QualityModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row.

    ``tail_probability`` is the probability of ``min_grade`` or higher, and a row is kept if it is
    at least ``min_probability``. A text that is null or has no words gets the lowest grade, and
    identical texts get identical grades. Without a model, both predictions are null and every row
    is kept.
    """
    predictions = docs.select(
        doc_id(), _build_prediction_column(docs, model, min_grade).alias("predicted")
    )
    kept_expr = f"coalesce(predicted.tail_probability >= {float(min_probability)}D, true) AS kept"
    return predictions.selectExpr("doc_id", "predicted.*", kept_expr)


def drop_low_grades(
    docs: DataFrame,
    model: QualityModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` marks as kept, preserving all columns."""
    if model is None:
        return docs
    return docs.filter(
        _build_prediction_column(docs, model, min_grade)["tail_probability"]
        >= min_probability
    )
