"""Toxicity scoring with a convolutional text classifier and per-language thresholds.

The network is trained on a bounded sample of labelled documents and then applied to every document
without a shuffle. Scores depend only on the text. The language only selects the decision threshold,
since the model is more confident in languages with more training examples. Thresholds are tuned on
all labelled documents, so a language missing from the training sample can still get its own.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm import text_cnn
from cohortscan.llm.batches import Batches, rebatch_by_bytes
from cohortscan.llm.corpus import doc_id, sanitize_text
from cohortscan.llm.model_files import load_arrays, save_arrays
from cohortscan.llm.text_cnn import CnnConfig, Encoded, TextCnn, logistic
from cohortscan.operators.joins import collect_bounded
from cohortscan.operators.row_masks import row_mask_join
from cohortscan.sources.scratch import ScratchScope, materialize

_EVEN = 0.5
_NEWTON_STEPS = 50
# Threshold search bins the log odds. These set the bins per unit and the maximum absolute log odds.
_LEVELS_PER_UNIT, _MOST_LOG_ODDS = 64, 32


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for sampling, training and calibration.

    The training sample has at most ``max_per_class`` documents and ``max_bytes_per_class`` of text
    per class, selected by a hash of the id. Texts are never truncated, so the longest are dropped
    when the byte limit is exceeded.

    Scores and thresholds are calibrated on out-of-fold predictions, with the sample split into
    ``folds`` folds. Each threshold maximises the F-beta score over all labelled documents, with
    ``recall_weight`` as beta. A language needs ``min_per_language`` texts of each class to get its
    own threshold; the others fall back to a shared one.
    """

    max_per_class: int = 3000
    max_bytes_per_class: int = 12 << 20
    folds: int = 3
    recall_weight: float = 1.0
    min_per_language: int = 10
    architecture: CnnConfig = CnnConfig()
    seed: int = 0


class ToxicityModel(NamedTuple):
    """A calibrated classifier. If ``network`` is None, it predicts ``base_rate`` for every text."""

    network: TextCnn | None
    base_rate: float
    thresholds: dict[str, float]
    shared_threshold: float

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.network is None:
            return np.full(len(texts), self.base_rate)
        return logistic(
            self.network.log_odds(Encoded.of(texts, len(self.network.filters)))
        )

    def thresholds_of(self, languages: pa.StringArray) -> np.ndarray:
        """Look up each language's threshold, falling back to the shared threshold."""
        indices = pc.index_in(
            languages, pa.array(self.thresholds, pa.string())
        ).fill_null(-1)
        return np.array([*self.thresholds.values(), self.shared_threshold])[
            indices.to_numpy()
        ]


def _input_columns(docs: DataFrame) -> list[Column]:
    lang_sql = "lang" if "lang" in docs.columns else "NULL"
    return [doc_id(), F.expr(f"string({lang_sql}) AS lang"), sanitize_text()]


def _sample_training_data(
    docs: DataFrame, marked: DataFrame, config: TrainingConfig
) -> pa.Table:
    hashed_labels = marked.withColumn(
        "ticket", F.xxhash64("doc_id", F.lit(config.seed))
    )
    clean, toxic = (
        hashed_labels.filter(f"label = {label}")
        .orderBy("ticket")
        .limit(config.max_per_class)
        for label in (0, 1)
    )
    sampled_docs = docs.select(_input_columns(docs)).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    deduplicated = sampled_docs.groupBy("ticket", "doc_id", "label").agg(
        F.expr("max(text) AS text")
    )
    sample = materialize(deduplicated)
    sizes = sample.selectExpr("ticket", "label", "octet_length(text) AS size")
    running_bytes = "sum(size) OVER (PARTITION BY label ORDER BY size, ticket) AS bytes"
    within_limit = sizes.selectExpr("ticket", running_bytes).filter(
        f"bytes <= {config.max_bytes_per_class}"
    )
    return (
        sample.join(F.broadcast(within_limit), "ticket", "left_semi")
        .toArrow()
        .sort_by("ticket")
    )


def _out_of_fold_log_odds(
    texts: Encoded, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Predict each text's log odds with a network trained on the other folds."""
    fold_ids = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels)) % config.folds
    log_odds = np.zeros(len(labels))
    for fold in np.unique(fold_ids):
        val_idx = np.flatnonzero(fold_ids == fold)
        train_idx = np.flatnonzero(fold_ids != fold)
        network = text_cnn.fit(
            texts.take(train_idx), labels[train_idx], config.architecture, config.seed
        )
        log_odds[val_idx] = network.log_odds(texts.take(val_idx))
    return log_odds


def fit_platt_scaling(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that calibrate the log odds (Platt 1999).

    Targets are smoothed away from 0 and 1, so the slope is finite even for separable classes. The
    slope is also weakly regularised towards 1, which stabilises it on small samples.
    """
    n_clean, n_toxic = np.bincount(labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([log_odds, np.ones(len(labels))])
    coefs = np.zeros(2)
    penalty = np.diag([1, 1e-6])
    for _ in range(_NEWTON_STEPS):
        p = logistic(design @ coefs)
        gradient = design.T @ (weights * (p - targets)) + penalty @ (coefs - [1, 0])
        step = np.linalg.solve(
            (design.T * weights * p * (1 - p)) @ design + penalty, gradient
        )
        coefs -= step / max(1, np.abs(step).max())
    return coefs


def find_best_threshold(
    log_odds: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    recall_weight: float = 1.0,
) -> float:
    """Return the log-odds threshold that maximises the F-score, midway between adjacent values."""
    levels, level_idx = np.unique(log_odds, return_inverse=True)
    level_counts = np.array(
        [np.bincount(level_idx, weights * labels), np.bincount(level_idx, weights)]
    )
    true_positives, predicted_positives = level_counts[:, ::-1].cumsum(1)[:, ::-1]
    best_idx = np.argmax(
        true_positives / (recall_weight**2 * true_positives[0] + predicted_positives)
    )
    return (levels[best_idx] + levels[best_idx - 1]) / 2 if best_idx else -np.inf


def fit(
    sample: pa.Table, base_rate: float, config: TrainingConfig = TrainingConfig()
) -> tuple[ToxicityModel, np.ndarray]:
    """Fit a model on ``text`` and ``label``, sampled from a corpus with toxic rate ``base_rate``.

    Returns a model with a default threshold of 0.5, and each text's out-of-fold score.
    """
    labels = sample["label"].to_numpy()
    class_counts = np.bincount(labels, minlength=2)
    if class_counts.min() < 2:
        return ToxicityModel(None, base_rate, {}, _EVEN), np.full(
            len(labels), base_rate
        )
    texts = Encoded.of(sample["text"].combine_chunks(), max(config.architecture.widths))
    weights = (len(labels) * np.array([1 - base_rate, base_rate]) / class_counts)[
        labels
    ]
    oof_log_odds = _out_of_fold_log_odds(texts, labels, config)
    slope, intercept = fit_platt_scaling(oof_log_odds, labels, weights)
    network = text_cnn.fit(texts, labels, config.architecture, config.seed)
    network = network._replace(
        output=slope * network.output, offset=slope * network.offset + intercept
    )
    return ToxicityModel(network, base_rate, {}, _EVEN), logistic(
        slope * oof_log_odds + intercept
    )


def _marked(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(doc_id(), F.expr("int(toxic) AS label")).filter(
        "label IN (0, 1)"
    )
    return materialize(
        valid_labels.dropna().groupBy("doc_id").agg(F.expr("max(label) AS label"))
    )


def _score_labelled_documents(
    docs: DataFrame, marked: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Return ``lang``, ``score`` and ``label`` per labelled document, without shuffling any text."""
    labelled = row_mask_join(
        docs.select(_input_columns(docs)), marked, "doc_id", "left_semi"
    )
    scores_by_doc = _compute_scores(labelled, model).groupBy("doc_id")
    max_scores = scores_by_doc.agg(
        F.expr("max(struct(score, lang, threshold)) AS worst")
    )
    return max_scores.select("doc_id", "worst.*").join(marked, "doc_id")


def _fit_thresholds(
    model: ToxicityModel, scores: DataFrame, config: TrainingConfig
) -> ToxicityModel:
    """Fit thresholds on binned scores, which limits each language to a few thousand rows."""
    log_odds = "ln(greatest(score, 1e-300D) / greatest(1 - score, 1e-300D))"
    clipped = f"greatest(least({log_odds}, {_MOST_LOG_ODDS}), -{_MOST_LOG_ODDS})"
    level_sql = (
        f"(floor({clipped} * {_LEVELS_PER_UNIT}) + 0.5D) / {_LEVELS_PER_UNIT} AS level"
    )
    # Also count every text under a null language, the group used to fit the shared threshold.
    lang_sql = "explode(array_distinct(array(lang, NULL))) AS lang"
    counts = (
        scores.selectExpr(lang_sql, level_sql, "label")
        .groupBy("lang", "level", "label")
        .count()
    )

    def select_threshold(group: pa.Table) -> pa.Table:
        levels, labels, weights = (
            group[name].to_numpy() for name in ("level", "label", "count")
        )
        has_min_samples = (
            np.bincount(labels, weights, 2).min() >= config.min_per_language
        )
        is_eligible = (
            has_min_samples or not group["lang"][0].is_valid
        ) and labels.min() < labels.max()
        threshold = find_best_threshold(levels, labels, weights, config.recall_weight)
        return pa.table(
            {"lang": group["lang"][:1], "threshold": [logistic(threshold)]}
        )[: int(is_eligible)]

    thresholds_df = counts.groupBy("lang").applyInArrow(
        select_threshold, "lang string, threshold double"
    )
    thresholds = dict(collect_bounded(thresholds_df, "languages"))
    shared = thresholds.pop(None, model.shared_threshold)
    return model._replace(
        thresholds=dict(sorted(thresholds.items())), shared_threshold=shared
    )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Labels with any other value, a null id or no matching document are ignored. Conflicting labels
    resolve to toxic, and duplicate documents count once. If either class has fewer than two texts,
    no network is trained and the model predicts the smoothed toxic rate for every text.
    """
    with ScratchScope():
        doc_labels = _marked(labels)
        base_rate = doc_labels.selectExpr(
            "(count_if(label = 1) + 0.5D) / (count(*) + 2)"
        ).first()[0]
        sample = _sample_training_data(docs, doc_labels, config)
        model, oof_scores = fit(sample, base_rate, config)
        if model.network is None:
            return model
        held_out = pa.table({"doc_id": sample["doc_id"], "unseen": oof_scores})
        held_out = F.broadcast(docs.sparkSession.createDataFrame(held_out))
        scores = _score_labelled_documents(docs, doc_labels, model).join(
            held_out, "doc_id", "left"
        )
        out_of_sample_scores = scores.withColumn("score", F.coalesce("unseen", "score"))
        return _fit_thresholds(model, out_of_sample_scores, config)


def recalibrate(
    docs: DataFrame,
    labels: DataFrame,
    model: ToxicityModel,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Refit the thresholds on new labels, such as a new corpus's, without retraining the network.

    Labels are handled as in ``train``, and should cover texts outside the training data. Unless
    both classes are present, every language falls back to the previous shared threshold.
    """
    with ScratchScope():
        return _fit_thresholds(
            model, _score_labelled_documents(docs, _marked(labels), model), config
        )


def evaluate(docs: DataFrame, labels: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute precision and recall on the labelled documents for each ``lang``, including null.

    Labels are handled as in ``train``, and documents are deduplicated by keeping the highest score.
    ``precision`` is null if nothing is flagged, and ``recall`` is null if nothing is toxic.
    """
    scores = _score_labelled_documents(docs, _marked(labels), model)
    counts = scores.groupBy("lang", "threshold").agg(
        F.expr("count(*) AS n_documents"),
        F.expr("count_if(label = 1) AS n_toxic"),
        F.expr("count_if(score >= threshold) AS n_flagged"),
        F.expr("count_if(score >= threshold AND label = 1) AS n_caught"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_caught, n_flagged) AS precision",
        "try_divide(n_caught, n_toxic) AS recall",
    )


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model with its thresholds to a new file."""
    calibration = {
        "base_rate": model.base_rate,
        "languages": list(model.thresholds),
        "thresholds": [*model.thresholds.values(), model.shared_threshold],
    }
    weights = model.network._asdict() if model.network else {}
    save_arrays(spark, path, "toxicity", calibration | weights)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_model``."""
    arrays = load_arrays(spark, path, "toxicity")
    network = TextCnn(*map(arrays.get, TextCnn._fields)) if "keys" in arrays else None
    *language_thresholds, shared_threshold = arrays["thresholds"].tolist()
    thresholds = dict(zip(arrays["languages"].tolist(), language_thresholds))
    return ToxicityModel(
        network, float(arrays["base_rate"]), thresholds, shared_threshold
    )


def _broadcast_model(spark: SparkSession, model: ToxicityModel) -> Broadcast:
    """Broadcast the model as plain tuples. The training sample limits also bound the model's size."""
    return spark.sparkContext.broadcast(
        (model.network and tuple(model.network), *model[1:])
    )


def _score(shared: Broadcast, batches: Batches) -> Batches:
    weights, *calibration = shared.value
    model = ToxicityModel(weights and TextCnn(*weights), *calibration)
    for batch in rebatch_by_bytes(batches):
        scores = model.scores(batch["text"])
        thresholds = model.thresholds_of(batch["lang"])
        predictions = {"score": scores, "threshold": thresholds}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang": batch["lang"]} | predictions
        )


def _compute_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    score_batches = partial(_score, _broadcast_model(docs.sparkSession, model))
    schema = "doc_id bigint, lang string, score double, threshold double"
    return docs.select(_input_columns(docs)).mapInArrow(score_batches, schema)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, the language's ``threshold`` and ``flagged`` for every row.

    The score is the probability that the text is toxic. Long texts are not truncated, and a null or
    empty text scores the same as out-of-vocabulary text. Scores at or above the threshold are
    flagged. A null or unknown ``lang`` uses the shared threshold. Duplicate rows are preserved, and
    empty input gives an empty result.
    """
    return _compute_scores(docs, model).selectExpr(
        "* EXCEPT (lang)", "score >= threshold AS flagged"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_documents`` flags, keeping all columns and avoiding a shuffle.

    Each row is scored on its own text, even if its id is null or duplicated.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("boolean")
    def is_clean(rows: pa.Array) -> pa.Array:
        scored = pa.concat_batches(
            list(_score(broadcast_model, [pa.RecordBatch.from_struct_array(rows)]))
        )
        return pc.less(scored["score"], scored["threshold"])

    return docs.filter(is_clean(F.struct(*_input_columns(docs))))
