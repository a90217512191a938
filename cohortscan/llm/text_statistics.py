"""Per-document statistics that measure how closely a text resembles prose."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortscan.llm.batches import (
    Batches,
    Words,
    hash_strings,
    list_lengths,
    combine_hashes,
    rebatch_by_bytes,
)
from cohortscan.llm.corpus import doc_id, text_hash, sanitize_text

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
SHORT_CHARS = 3
ECHO_WORDS = 4
_SHINGLE_WORDS = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
    "n_capital_words",
    "n_signed_words",
    "n_echoed_words",
)


def _get_repeated_word_mask(word_ids: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram of ``WINDOW_WORDS`` words that repeats within its text."""
    mask = np.zeros(len(word_ids), bool)
    last_offset = WINDOW_WORDS - 1
    starts = np.flatnonzero(row_idx[last_offset:] == row_idx[:-last_offset])
    # Extend the n-grams one word at a time, pruning each as soon as its prefix is unique.
    group_ids = row_idx[starts]
    for offset in range(WINDOW_WORDS):
        prefix_keys = group_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        group_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    for offset in range(WINDOW_WORDS):
        mask[starts + offset] = True
    return mask


def _count_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Count the total and distinct non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    row_idx = np.repeat(np.arange(len(texts)), list_lengths(line_lists))[is_nonblank]
    distinct_keys = np.unique(
        row_idx << 32 | lines.dictionary_encode().indices.to_numpy()[is_nonblank]
    )
    return tuple(
        np.bincount(idx, minlength=len(texts)) for idx in (row_idx, distinct_keys >> 32)
    )


def _min_hashes(word_hashes: np.ndarray, words: Words) -> np.ndarray:
    """Return the minimum shingle hash (MinHash) of each text."""
    shingles = word_hashes
    last_offset = _SHINGLE_WORDS - 1
    for offset in range(1, _SHINGLE_WORDS):
        shingles = combine_hashes(shingles[:-1], word_hashes[offset:])
    valid_starts = np.flatnonzero(words.row[last_offset:] == words.row[:-last_offset])
    min_hashes = np.full(len(words.per_row), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes, words.row[valid_starts], shingles[valid_starts].view(np.int64)
    )
    return min_hashes


def compute_text_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute ``min_hash`` and the ``COUNT_COLUMNS`` for each text."""
    words = Words.of(texts)
    vocabulary, word_ids = words.encoded()

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.row, word_values, len(texts)).astype(np.int64)

    def lookup_and_sum(vocabulary_values: pa.Array) -> np.ndarray:
        return sum_per_text(vocabulary_values.to_numpy(zero_copy_only=False)[word_ids])

    n_lines, n_distinct_lines = _count_lines(texts)
    is_recent_repeat = np.zeros(len(word_ids), bool)
    lengths = pc.utf8_length(vocabulary)
    for lag in range(1, ECHO_WORDS + 1):
        is_recent_repeat[lag:] |= (word_ids[lag:] == word_ids[:-lag]) & (
            words.row[lag:] == words.row[:-lag]
        )
    return {
        "min_hash": _min_hashes(hash_strings(vocabulary)[word_ids], words),
        "n_words": words.per_row,
        "word_chars": lookup_and_sum(lengths),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_per_text(_get_repeated_word_mask(word_ids, words.row)),
        "n_lines": n_lines,
        "n_short_words": lookup_and_sum(pc.less_equal(lengths, SHORT_CHARS)),
        "n_capital_words": lookup_and_sum(
            pc.not_equal(pc.utf8_lower(vocabulary), vocabulary)
        ),
        "n_signed_words": words.per_row - lookup_and_sum(pc.utf8_is_alpha(vocabulary)),
        "n_echoed_words": sum_per_text(is_recent_repeat),
    }


def _compute_batch_counts(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        passthrough = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(passthrough | compute_text_counts(batch["text"]))


def compute_text_statistics(
    docs_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``source`` and these counts for each document.

    - ``n_words``, ``word_chars``: words, and their total length in code points.
    - ``n_symbols``: characters matching ``SYMBOLS``.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated n-gram of ``WINDOW_WORDS`` words.
    - ``n_short_words``: words of at most ``SHORT_CHARS`` code points.
    - ``n_capital_words``, ``n_signed_words``: words with an uppercase letter, and with a non-letter.
    - ``n_echoed_words``: words that repeat one of the previous ``ECHO_WORDS`` words.

    All counts are 0 for a null text. The result also includes ``min_hash``, which most
    near-duplicates share, and the columns in ``passthrough_cols``.
    """
    label_cols = (docs_df[name].cast("string") for name in ("lang", "source"))
    input_df = docs_df.select(
        doc_id(), text_hash(), *label_cols, *passthrough_cols, sanitize_text()
    )
    counts_ddl = ", ".join(f"{name} bigint" for name in ("min_hash", *COUNT_COLUMNS))
    return input_df.mapInArrow(
        _compute_batch_counts, f"{input_df.drop('text').schema.toDDL()}, {counts_ddl}"
    )
