"""Language-model scores from the quantised counts in a log-frequency Bloom filter.

Each order is interpolated with the next lower one:
P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m).
The weight m grows with c(h), because even frequent contexts are followed by unseen words. Unigrams
use additive smoothing, with one extra type for all out-of-vocabulary tokens.

The full filter grows with the corpus and may not fit on one executor. The head filter, which holds
only the frequent n-grams, has a bounded size, so it is broadcast and resolves most lookups locally.
The remaining keys are shuffled to their segments, and their levels are shuffled back. Text is read
once and never shuffled, and the query plan is the same at any scale.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from cohortscan.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    rebatch_by_bytes,
    expand_run_lengths,
)
from cohortscan.llm.bloom import build_filter, levels_to_counts, probe_levels
from cohortscan.llm.corpus import doc_id, sanitize_text
from cohortscan.llm.ngram_counts import (
    MIN_EXACT_COUNT,
    BATCH_BYTES,
    Grams,
    NgramModel,
    estimate_segment_count,
)
from cohortscan.llm.runs import Run, iter_rows, shuffle_runs
from cohortscan.operators.row_masks import ensure_parquet_scan

ADDED_COUNT = 0.1
# The head filter holds n-grams with a relative frequency of at least 1 / COMMON_TOKENS, so it has
# at most this many per order. For a bigram model it stays under 64 MB, including unigram counts.
COMMON_TOKENS = 1 << 21

# Consecutive levels a key must match in the head filter, to rule out false positives.
_SURE_LEVELS = MIN_EXACT_COUNT.bit_length()
# A lookup's return address packs its batch ID, followed by its position within the batch.
_PARTITION_BITS = 22
_SLAB_BITS = 14
_PLACE_BITS = 28
# Odd multiplier that distributes batch IDs uniformly without collisions.
_SPREAD = 0x9E3779B97
_SCORED = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. The lower-order weight is ``prior + per_count * c(h)``."""

    prior: float = 20.0
    per_count: float = 1.0


class _Head(NamedTuple):
    """Bloom filter of the frequent n-grams, omitting the ``skipped`` levels they all share.

    ``tokens`` holds the sorted unigram keys, and ``counts`` their exact counts.
    """

    bits: np.ndarray
    skipped: int
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, model: NgramModel, common_tokens: int) -> "_Head":
        skipped = (model.n_tokens // (common_tokens * MIN_EXACT_COUNT)).bit_length()
        frequent = (
            model.listed().filter(f"count >= {MIN_EXACT_COUNT << skipped}").toArrow()
        )
        keys = frequent["key"].to_numpy().view(np.uint64)
        counts = frequent["count"].to_numpy()
        unigram_idx = np.flatnonzero(keys & 1)
        unigram_idx = unigram_idx[keys[unigram_idx].argsort()]
        bits = build_filter(keys, counts >> skipped, model.bits_per_entry)
        return cls(bits, skipped, keys[unigram_idx], counts[unigram_idx])

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of levels for each key, or 0 if it is not in the head filter."""
        matched_levels = probe_levels(self.bits, keys)
        return (matched_levels + self.skipped) * (matched_levels >= _SURE_LEVELS)


def _exact_counts(
    sorted_keys: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the count of each key that is a unigram in ``sorted_keys``, and 0 for other keys."""
    result = np.zeros(len(keys), np.uint64)
    unigram_idx = np.flatnonzero(keys & bool(len(sorted_keys)))
    positions = sorted_keys[:-1].searchsorted(keys[unigram_idx])
    result[unigram_idx] = counts[positions] * (
        sorted_keys[positions] == keys[unigram_idx]
    )
    return result


def _known_and_lift(
    exact_counts: np.ndarray, doc_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's in-vocabulary token count and total log10 lift over unseen tokens."""
    starts = lengths_to_offsets(doc_lengths)[:-1]
    lifts = np.log10(1 + exact_counts / ADDED_COUNT)
    return np.add.reduceat(exact_counts > 0, starts), np.add.reduceat(lifts, starts)


def _parcel(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write(batch)
    return sink.getvalue().to_pybytes()


def _ask(
    shared: Broadcast, order: int, n_segments: int, batches: Batches
) -> Iterator[Run]:
    """Yield each batch's serialised head-filter results, then lookups for its unresolved keys."""
    head = _Head(*shared.value)
    partition_id = TaskContext.get().partitionId()
    for batch_idx, batch in enumerate(rebatch_by_bytes(batches, size=BATCH_BYTES)):
        ngrams = Grams.of(batch["text"], order, n_segments)
        keys = ngrams.keys.T.ravel()
        if (
            partition_id >> _PARTITION_BITS
            or batch_idx >> _SLAB_BITS
            or len(keys) >> _PLACE_BITS
        ):
            raise ValueError(
                "too many partitions, or too much text in a partition or a row"
            )
        batch_key = (
            (partition_id << _SLAB_BITS | batch_idx) * _SPREAD << _PLACE_BITS
        ) % 2**64
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        exact_counts = _exact_counts(head.tokens, head.counts, unique_keys)
        levels = (
            head.levels(unique_keys) * ((exact_counts > 0) | (unique_keys & 1 == 0))
        )[inverse]
        n_known, lift = _known_and_lift(exact_counts[inverse[::order]], ngrams.per_row)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": ngrams.per_row,
            "n_known": n_known,
        }
        columns |= {
            "lift": lift,
            "levels": to_binary_array(
                levels, lengths_to_offsets(order * ngrams.per_row)
            ),
        }
        yield Run(
            *np.full((2, 1), batch_key, np.uint64), _parcel(pa.record_batch(columns))
        )
        unresolved_idx = np.flatnonzero((levels == 0) & (keys != 0))
        yield Run(keys[unresolved_idx], unresolved_idx.view(np.uint64) + batch_key)


def _answer(batches: Batches) -> Iterator[Run]:
    """Resolve lookups, packing levels in the low byte and exact unigram counts in higher bytes."""
    bits, sorted_keys, counts = np.zeros((3, 1), np.uint64)
    for row in iter_rows(batches):
        if row["bits"].is_valid:
            bits = np.frombuffer(row["bits"].as_py(), np.uint64)
            sorted_keys, counts = np.array(
                [row["listed"].values, row["counts"].values]
            ).view(np.uint64)
        elif (run := Run.of(row)).parcel is not None:
            yield run
        else:
            results = _exact_counts(sorted_keys, counts, run.keys) << 8 | probe_levels(
                bits, run.keys
            )
            yield Run(run.values[results > 0], results[results > 0])


@dataclass(frozen=True)
class _Scorer:
    denominator: float
    smoothing: Smoothing

    def _probabilities(self, counts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        lower_order_counts = counts[0]
        probability = (lower_order_counts + ADDED_COUNT) / self.denominator
        for n, ngram_counts in enumerate(counts[1:], 2):
            context_counts = np.where(
                positions + 2 >= n, np.roll(lower_order_counts, 1), 0
            )
            # An n-gram's count cannot exceed its parts'; capping it also fixes most filter errors.
            lower_order_counts = np.minimum(
                ngram_counts, np.minimum(context_counts, lower_order_counts)
            )
            weight = self.smoothing.prior + self.smoothing.per_count * context_counts
            probability = (lower_order_counts + weight * probability) / (
                context_counts + weight
            )
        return np.minimum(probability, 1)

    def _rows(
        self, batch: pa.RecordBatch, levels: np.ndarray, rare_counts: np.ndarray
    ) -> pa.RecordBatch:
        doc_lengths = batch["n_tokens"].to_numpy()
        counts = levels_to_counts(levels.reshape(len(rare_counts), -1).T)
        log_probs = np.log10(
            self._probabilities(counts, expand_run_lengths(doc_lengths)[1])
        )
        n_known, lift = _known_and_lift(rare_counts, doc_lengths)
        unseen_score = doc_lengths * math.log10(ADDED_COUNT / self.denominator)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": doc_lengths,
                "n_known": n_known + batch["n_known"].to_numpy(),
                "base_score": unseen_score + lift + batch["lift"].to_numpy(),
                "score": np.add.reduceat(
                    log_probs, lengths_to_offsets(doc_lengths)[:-1]
                ),
            }
        )

    def score(self, batches: Batches) -> Batches:
        """Merge lookup results into their batches, which arrive first, and score the documents."""
        buffered = {}
        for run in map(Run.of, iter_rows(batches)):
            batch_ids = run.keys >> _PLACE_BITS
            positions = run.keys.view(np.int64) % (1 << _PLACE_BITS)
            if run.parcel is not None:
                batch = pa.ipc.open_stream(run.parcel).read_next_batch()
                rare_counts = np.zeros(batch["n_tokens"].sum().as_py(), np.uint32)
                buffered[batch_ids[0]] = (
                    batch,
                    get_bytes_and_offsets(batch["levels"])[0].copy(),
                    rare_counts,
                )
                continue
            for group_idx in np.split(
                np.arange(len(batch_ids)), 1 + np.flatnonzero(np.diff(batch_ids))
            ):
                (_, levels, rare_counts), exact_idx = (
                    buffered[batch_ids[group_idx[0]]],
                    group_idx[run.values[group_idx] > 255],
                )
                levels[positions[group_idx]] = run.values[group_idx]
                rare_counts[positions[exact_idx] * len(rare_counts) // len(levels)] = (
                    run.values[exact_idx] >> 8
                )
        return (self._rows(*batch_state) for batch_state in buffered.values())


def score_documents(
    docs_df: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    common_tokens: int = COMMON_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``score`` (log10 probability of ``text``).

    ``base_score`` is a baseline log10 probability from exact unigram counts, and ``n_known`` is the
    number of tokens seen in training. Null or empty text is scored as a single end token. Identical
    texts get identical scores, and empty input returns no rows. A model trained on an empty corpus
    scores every document as 0.

    Documents in the training set score far higher than comparable held-out documents, so the same
    threshold cannot be used for both.
    """
    head_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        tuple(_Head.of(model, common_tokens))
    )
    # Retried tasks must produce identical batches, which requires materialised input.
    texts_df = ensure_parquet_scan(docs_df.select(doc_id(), sanitize_text()))
    n_tasks = estimate_segment_count(texts_df, model.segment_text_bytes)
    build_lookups = partial(_ask, head_broadcast, model.order, model.n_segments)
    n_lanes = n_tasks // model.n_segments
    segments_df = model.segments.select("segment", "bits", "listed", "counts")
    lookups_df = shuffle_runs(
        texts_df,
        build_lookups,
        model.n_segments,
        lanes=max(n_lanes, 1),
        waiting=segments_df,
    )
    scorer = _Scorer(model.n_tokens + ADDED_COUNT * (model.n_types + 1), smoothing)
    return shuffle_runs(lookups_df, _answer, n_tasks).mapInArrow(
        partial(_Scorer.score, scorer), _SCORED
    )
