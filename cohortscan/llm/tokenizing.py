"""Tokenize text with a ``tokenizers`` file, caching ids to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from cohortscan.llm.batches import (
    Batches,
    to_binary_array,
    list_lengths,
    lengths_to_offsets,
    slice_by_weight,
    get_bytes_and_offsets,
    rebatch_by_bytes,
)

# Cache size limit per worker, enough for about two million words.
_REMEMBERED_BYTES = 80 << 20
_BYTES_PER_CALL = 16 << 10
_ID_LISTS = pa.list_(pa.uint32())
# Byte lookup tables. The last marks UTF-8 lead bytes of non-ASCII whitespace, such as U+00A0.
_BLANK = np.isin(range(256), list(b" \t\n\v\f\r"))
_LETTER = np.isin(range(256), list(ascii_letters.encode()))
_PUNCTUATION = np.isin(range(256), list(b'!"#$%&()*+,-./:;<=>?'))
_WIDE_BLANK_LEAD = np.isin(range(256), [0xC2, 0xE1, 0xE2, 0xE3])


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never span two words."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where a byte-level tokenizer is guaranteed to split.

    These are the start of a text, the last ASCII whitespace before a word, and punctuation directly
    after an ASCII letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    candidates = 1 + np.flatnonzero(data[1:-1] < ord("@"))
    prev_byte, curr_byte, next_byte = (data[candidates + shift] for shift in (-1, 0, 1))
    starts_word = (
        _BLANK[curr_byte]
        & (next_byte > 0x20)
        & ~_WIDE_BLANK_LEAD[next_byte]
        & ~is_start[candidates + 1]
    )
    is_start[
        candidates[starts_word | (_LETTER[prev_byte] & _PUNCTUATION[curr_byte])]
    ] = True
    return np.flatnonzero(is_start)


def _to_byte_level_chars(data: np.ndarray) -> str:
    """Map bytes to the byte-level alphabet: visible Latin-1 as is, the rest from U+0100 upward."""
    needs_remap = np.array(
        [not chr(value).isprintable() or value == 0x20 for value in range(256)]
    )
    alphabet = np.where(
        needs_remap, 255 + np.cumsum(needs_remap), np.arange(256)
    ).astype("<u2")
    return alphabet[data].tobytes().decode("utf-16-le")


class _CachedEncoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, definition: str, by_word: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LISTS)

    def _ask_model(self, words: pa.StringArray) -> Iterator[pa.ListArray]:
        """Encode alphabetic words by calling the model directly.

        They need no pre-tokenization, and this is several times faster than the full pipeline.
        """
        tokenize = self._tokenizer.model.tokenize
        for word_slice in slice_by_weight(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            data, offsets = get_bytes_and_offsets(words[word_slice])
            chars = _to_byte_level_chars(data)
            token_lists = (
                tokenize(chars[start:stop])
                for start, stop in pairwise(offsets.tolist())
            )
            yield pa.array(
                [[token.id for token in tokens] for tokens in token_lists], _ID_LISTS
            )

    def _ask_tokenizer(self, words: pa.StringArray) -> Iterator[pa.ListArray]:
        for word_slice in slice_by_weight(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            texts = words[word_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            yield pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding and storing any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_idx = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[word_idx] = np.arange(len(word_idx))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        is_alpha = pc.match_substring_regex(words.take(misses), r"^ ?\pL+$")
        use_fast_path = is_alpha.to_numpy(zero_copy_only=False) & self._by_word
        cache_idx[np.append(misses[use_fast_path], misses[~use_fast_path])] = len(
            self._words
        ) + np.arange(len(misses))
        fast_path_words = words.take(misses[use_fast_path])
        fallback_words = words.take(misses[~use_fast_path])
        self._words, self._ids = (
            pa.concat_arrays([self._words, fast_path_words, fallback_words]),
            pa.concat_arrays(
                [
                    self._ids,
                    *self._ask_model(fast_path_words),
                    *self._ask_tokenizer(fallback_words),
                ]
            ),
        )
        return self._ids.take(cache_idx[:-1])

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = get_bytes_and_offsets(texts)
        starts = _word_starts(data, offsets) if self._by_word else np.unique(offsets)
        words = to_binary_array(data, starts).view(pa.string()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = lengths_to_offsets(list_lengths(ids))[
            np.searchsorted(starts, offsets)
        ]
        return ids.flatten().to_numpy(), token_offsets


class Tokenizer:
    """A ``tokenizers`` JSON definition, broadcast to the workers, with an end-of-document id.

    No other special tokens are added, and special token strings in a text are encoded as plain text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        vocabulary = tokenizers.Tokenizer.from_str(definition).get_vocab()
        self.end_id = end_id
        self.id_bytes = 2 if max(end_id, *vocabulary.values()) < 1 << 16 else 4
        self._by_word = _splits_at_spaces(json.loads(definition))
        # Workers keep broadcast values between tasks, so the encoder cached in this dict is reused.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` inside a task, yielding (batch, concatenated 32-bit ids, offsets)."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachedEncoder(
                worker_state["definition"], self._by_word
            )
        for batch in rebatch_by_bytes(batches):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
                "<u4", copy=False
            )
            yield batch, terminated_ids, offsets + np.arange(len(offsets))
