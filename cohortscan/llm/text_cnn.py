"""A small convolutional network for text classification (Kim 2014), implemented in NumPy.

A word's embedding is the sum of its hashed subword embeddings: the word itself and its short byte
prefixes, which inflected forms share. Filters of several widths are convolved over the embeddings,
the top activations of each filter are pooled, and a linear layer maps them to log odds.

Global max pooling can't distinguish a harmless single mention of a word from repeated use.
Activations are therefore max-pooled over short windows, and each text's top k windows are kept in
rank order (k-max pooling, Kalchbrenner et al. 2014).
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cohortscan.llm.batches import (
    Words,
    hash_strings,
    combine_hashes,
    lengths_to_offsets,
    get_bytes_and_offsets,
    expand_run_lengths,
)

# Punctuation stripped from both ends of a word.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’‚“”„…–—"
_PREFIX_BYTES = (4, 5, 6, 7)
POOL_WINDOW_WORDS = 8
# Convolve this many pooling windows at a time, so only the maxima of a long text stay in memory.
_POOL_WINDOWS_PER_BATCH = 1 << 11
_WEIGHT_INIT_SCALE = 0.1
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class CnnConfig:
    """Architecture and training hyperparameters.

    A subword gets an embedding if it occurs in at least ``min_texts`` training texts. ``peaks`` is
    the k in k-max pooling, where 1 is plain max pooling. Training runs ``steps`` class-balanced
    batches of ``batch_texts`` texts, regardless of the sample size.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks: int = 4
    min_texts: int = 3
    steps: int = 300
    batch_texts: int = 16
    rate: float = 0.01
    word_dropout: float = 0.25


class Encoded(NamedTuple):
    """Network input: the concatenated word ids of all texts, with padding after each text.

    Attributes:
        pieces: Subword hashes, one row per distinct word.
        words: The row of ``pieces`` for each position. The padding id is ``len(pieces)``.
        starts: The start offset of each text in ``words``, followed by the final end offset.
    """

    pieces: np.ndarray
    words: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, padding: int) -> "Encoded":
        """Split texts into words and encode them. The texts must not be null."""
        words = Words.of(texts)
        vocabulary, codes = words.encoded()
        text_offsets = lengths_to_offsets(words.per_row + padding)
        word_ids = np.full(text_offsets[-1], len(vocabulary), np.int32)
        word_ids[np.arange(len(codes)) + padding * words.row] = codes
        return cls(_hash_subwords(vocabulary), word_ids, text_offsets)

    def take(self, indices: np.ndarray) -> "Encoded":
        """Select the texts at the given indices."""
        parts = [self.words[self.starts[i] : self.starts[i + 1]] for i in indices]
        return Encoded(
            self.pieces,
            np.concatenate(parts),
            lengths_to_offsets(list(map(len, parts))),
        )


def _hash_subwords(words: pa.StringArray) -> np.ndarray:
    normalized = pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))
    data, offsets = get_bytes_and_offsets(normalized)
    heads = sliding_window_view(np.pad(data, (0, 8)), 8)[offsets[:-1]]
    heads = (heads * (np.arange(8) < np.diff(offsets)[:, None])).view("<u8")[:, 0]
    prefixes = (
        combine_hashes(heads & np.uint64((1 << 8 * size) - 1), size)
        for size in _PREFIX_BYTES
    )
    return np.column_stack([hash_strings(normalized), *prefixes])


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _split_pool_windows(text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of pooling windows (in words) and of texts (in pooling windows)."""
    windows_per_text = -(-np.diff(text_offsets) // POOL_WINDOW_WORDS)
    text_idx, window_idx = expand_run_lengths(windows_per_text)
    return np.append(
        text_offsets[text_idx] + POOL_WINDOW_WORDS * window_idx, text_offsets[-1]
    ), lengths_to_offsets(windows_per_text)


def _get_window_positions(offsets: np.ndarray) -> np.ndarray:
    """Return one column of positions per pooling window. Short windows repeat their last position."""
    return np.minimum(
        offsets[:-1] + np.arange(POOL_WINDOW_WORDS)[:, None], offsets[1:] - 1
    )


def _pop_top_k(
    maxima: np.ndarray, text_offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` maxima and their window indices, each shaped (text, rank, filter).

    Selected entries of ``maxima`` are set to ``-inf`` in place. A text with fewer than ``k``
    windows gets ``-inf`` at the remaining ranks.
    """
    values, indices = [], []
    filter_idx = np.arange(len(maxima))[:, None]
    window_idx = np.arange(text_offsets[-1], dtype=np.int32)
    for _ in range(k):
        values.append(np.maximum.reduceat(maxima, text_offsets[:-1], axis=1))
        is_max = maxima == np.repeat(values[-1], np.diff(text_offsets), axis=1)
        indices.append(
            np.maximum.reduceat(is_max * window_idx, text_offsets[:-1], axis=1)
        )
        maxima[filter_idx, indices[-1]] = -np.inf
    return np.transpose(values, (2, 0, 1)), np.transpose(indices, (2, 0, 1))


class TextCnn(NamedTuple):
    """Model weights and forward pass.

    Attributes:
        keys: Hashes of the subwords that have an embedding. Out-of-vocabulary subwords are ignored.
        vectors: The embedding matrix: one row per key, plus a final row of zeros.
        filters: Convolution weights shaped (lag, filter, dimension), where lag is the distance from
            the last word in the receptive field. They are zero beyond a filter's width.
        output: Linear layer weights, ordered by pooling rank and then by filter.
    """

    keys: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @property
    def peaks(self) -> int:
        """The number of pooling windows kept per text and filter (the k in k-max pooling)."""
        return len(self.output) // len(self.biases)

    def rows_of(self, subwords: np.ndarray) -> np.ndarray:
        """Return the rows of ``vectors`` to sum for each word, with a final entry for padding."""
        indices = pc.index_in(pa.array(subwords.ravel()), pa.array(self.keys))
        subword_ids = (
            indices.fill_null(len(self.keys)).to_numpy().reshape(subwords.shape)
        )
        return np.pad(subword_ids, ((0, 1), (0, 0)), constant_values=len(self.keys))

    def responses(self, embeddings: np.ndarray) -> np.ndarray:
        """Apply a causal convolution and return each filter's response at each position."""
        total = embeddings @ self.filters[0].T
        for lag in range(1, len(self.filters)):
            total[lag:] += embeddings[:-lag] @ self.filters[lag].T
        return total

    def log_odds(self, texts: Encoded) -> np.ndarray:
        """Predict the log odds of the positive class for each text."""
        subword_ids = self.rows_of(texts.pieces)
        max_lag = len(self.filters) - 1
        embeddings = sum(self.vectors.take(ids, axis=0) for ids in subword_ids.T)
        window_offsets, text_window_offsets = _split_pool_windows(texts.starts)
        maxima = np.empty((len(self.biases), len(window_offsets) - 1), np.float32)
        for start in range(0, len(window_offsets) - 1, _POOL_WINDOWS_PER_BATCH):
            bounds = window_offsets[start : start + _POOL_WINDOWS_PER_BATCH + 1]
            context_start = max(bounds[0] - max_lag, 0)
            batch = slice(start, start + _POOL_WINDOWS_PER_BATCH)
            responses = self.responses(
                embeddings.take(texts.words[context_start : bounds[-1]], axis=0)
            )
            maxima[:, batch] = (
                responses.take(_get_window_positions(bounds - context_start), axis=0)
                .max(0)
                .T
            )
        pooled, _ = _pop_top_k(maxima, text_window_offsets, self.peaks)
        activations = np.maximum(pooled + self.biases, 0).reshape(-1, len(self.output))
        return activations.astype(float) @ self.output + self.offset


class Gradients(NamedTuple):
    """Gradients of the mean log loss. ``vectors`` is sparse and covers only the ``touched`` rows."""

    touched: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    offset: np.ndarray


def gradients(
    model: TextCnn,
    subword_ids: np.ndarray,
    text_offsets: np.ndarray,
    labels: np.ndarray,
) -> Gradients:
    """Backpropagate one batch. ``subword_ids`` holds the embedding rows for each position.

    Pooling routes gradients to only a few positions per text and filter, so that step is cheap.
    """
    embeddings = sum(model.vectors.take(ids, axis=0) for ids in subword_ids.T)
    responses = model.responses(embeddings)
    window_offsets, text_window_offsets = _split_pool_windows(text_offsets)
    positions = _get_window_positions(window_offsets)
    window_responses = responses.take(positions, axis=0)
    pooled, top_windows = _pop_top_k(
        window_responses.max(0).T.copy(), text_window_offsets, model.peaks
    )
    top_positions = positions[
        window_responses[:, top_windows, np.arange(len(model.biases))].argmax(0),
        top_windows,
    ]
    activations = np.maximum(pooled + model.biases, 0).reshape(-1, len(model.output))
    grad_logits = (logistic(activations @ model.output + model.offset) - labels) / len(
        labels
    )
    grad_pooled = (grad_logits[:, None] * model.output * (activations > 0)).reshape(
        -1, len(model.biases)
    )
    # Negative positions before the first text wrap around to the padding after the last text.
    receptive_fields = (
        top_positions.reshape(grad_pooled.shape)
        - np.arange(len(model.filters))[:, None, None]
    )
    grad_filters = np.einsum("tf,ltfd->lfd", grad_pooled, embeddings[receptive_fields])
    grad_words = np.einsum("tf,lfd->ltfd", grad_pooled, model.filters)
    unique_ids, inverse = np.unique(subword_ids[receptive_fields], return_inverse=True)
    grad_vectors = np.zeros((len(unique_ids), grad_words.shape[-1]))
    np.add.at(grad_vectors, inverse, grad_words[..., None, :])
    return Gradients(
        unique_ids,
        grad_vectors,
        grad_filters,
        grad_pooled.sum(0),
        grad_logits @ activations,
        grad_logits.sum(),
    )


def _count_subwords(
    texts: Encoded, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct subword hashes and their document frequencies per class."""
    keys, subword_ids = np.unique(texts.pieces, return_inverse=True)
    counts = np.zeros((2, len(keys)))
    for label, (start, stop) in zip(labels, pairwise(texts.starts)):
        word_ids = texts.words[start:stop]
        counts[label, subword_ids[word_ids[word_ids < len(subword_ids)]]] += 1
    return keys, counts


def _score_positive_association(counts: np.ndarray) -> np.ndarray:
    """Score each subword's association with the positive class, from 0 to 1.

    The score combines significance and class purity. Some subwords are associated by chance, so
    the likelihood ratio must exceed the number of subwords (a multiple-testing correction).
    """
    expected = counts.sum(0) * counts.sum(1, keepdims=True) / max(counts.sum(), 1)
    log_ratio = (
        counts * np.log(np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(0)
    purity = np.maximum(1 - (counts[0] + 0.5) / (expected[0] + 0.5), 0)
    return logistic(log_ratio - np.log1p(len(log_ratio))) * purity**2


def _init_network(
    texts: Encoded, labels: np.ndarray, config: CnnConfig, rng: np.random.Generator
) -> TextCnn:
    """Small random weights, but for one dimension that carries each piece's ``_evidence``.

    A pooled filter learns only from the window that it already prefers. From a blind start it
    would rarely meet the few telling words of a long text, and learn the texts by heart instead.
    """

    def sample_weights(*shape: int) -> np.ndarray:
        return _WEIGHT_INIT_SCALE * rng.standard_normal(shape, np.float32)

    keys, counts = _count_subwords(texts, labels)
    in_vocabulary = counts.sum(0) >= config.min_texts
    vectors = sample_weights(in_vocabulary.sum() + 1, config.dimensions)
    vectors[:-1, 0] = _score_positive_association(counts[:, in_vocabulary])
    vectors[-1] = 0
    widths = np.repeat(config.widths, config.filters_per_width)
    filters = sample_weights(widths.max(), len(widths), config.dimensions)
    filters[:, :, 0] += 1 / widths
    filters[np.arange(widths.max())[:, None] >= widths] = 0
    biases = np.zeros(len(widths), np.float32)
    # Start as plain max pooling. Lower ranks gain weight only if that reduces the loss.
    output = np.repeat(np.arange(config.peaks) == 0, len(widths)) * 4 / len(widths)
    return TextCnn(
        keys[in_vocabulary], vectors, filters, biases, output, np.array(-2.0)
    )


def _adam_step(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update Adam's first and second ``moments`` in place and return the bias-corrected direction."""
    moments[0] += (1 - _MEAN_DECAY) * (gradient - moments[0])
    moments[1] += (1 - _SQUARE_DECAY) * (gradient**2 - moments[1])
    rms = np.sqrt(moments[1] / (1 - _SQUARE_DECAY**step))
    return moments[0] / (1 - _MEAN_DECAY**step) / (rms + 1e-8)


def fit(
    texts: Encoded, labels: np.ndarray, config: CnnConfig, seed: int = 0
) -> TextCnn:
    """Train on texts labeled 0 or 1. Both labels must occur, and the odds assume balanced classes.

    Dense layers use Adam. Embeddings use plain SGD, so a subword's update stays proportional to
    the errors it contributes to.
    """
    rng = np.random.default_rng(seed)
    model = _init_network(texts, labels, config, rng)
    subword_ids = model.rows_of(texts.pieces)
    filter_mask = model.filters != 0
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    adam_state = [np.zeros((2, *weights.shape)) for weights in model[2:]]
    for step in range(1, config.steps + 1):
        batch_idx = np.concatenate(
            [rng.choice(idx, config.batch_texts // 2) for idx in class_indices]
        )
        _, word_ids, text_offsets = texts.take(batch_idx)
        word_ids[rng.random(len(word_ids)) < config.word_dropout] = len(texts.pieces)
        grads = gradients(model, subword_ids[word_ids], text_offsets, labels[batch_idx])
        learning_rate = config.rate * min(1, 2 - 2 * (step - 1) / config.steps)
        for weights, moments, gradient in zip(model[2:], adam_state, grads[2:]):
            weights -= learning_rate * _adam_step(moments, gradient, step)
        model.filters[~filter_mask] = 0
        model.vectors[grads.touched] -= (
            learning_rate * config.batch_texts * grads.vectors
        )
        model.vectors[-1] = 0
    return model
