"""Count all word n-grams in a corpus and store them in a segmented log-frequency Bloom filter.

N-grams are identified by 64-bit keys, whose lowest bit distinguishes unigrams from higher orders.
Keys are range-partitioned into segments. Counts are aggregated map-side before the shuffle, so a
frequent n-gram sends its segment one entry per run rather than one per occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.batches import (
    Batches,
    Words,
    combine_hashes,
    lengths_to_offsets,
    rebatch_by_bytes,
    expand_run_lengths,
)
from cohortscan.llm.bloom import build_filter
from cohortscan.llm.corpus import sanitize_text
from cohortscan.llm.runs import PAIRS_IN_MEMORY, Run, iter_rows, merged, shuffle_runs
from cohortscan.sources.scratch import materialize

SEGMENT_TEXT_BYTES = 16 << 20
BATCH_BYTES = 3 << 19
# Minimum count at which a higher-order n-gram's exact count is stored alongside the filter.
MIN_EXACT_COUNT = 4
_END = 1
# Bits kept in a higher-order n-gram's key after the segment prefix. Key collisions remain far
# rarer than filter false positives, and the zeroed low bits add no shuffle cost.
_BITS_IN_SEGMENT = 35
_SEGMENT_SCHEMA = """segment bigint, bits binary, n_bytes bigint, n_tokens bigint, n_types bigint,
    listed array<bigint>, counts array<bigint>"""


class Grams(NamedTuple):
    """N-gram keys of concatenated texts, each tokenised as ASCII-lowercased words and an end token.

    ``keys[n - 1]`` holds the key of the n-gram ending at each token, or 0 if there are too few
    preceding tokens. The end token also serves as the context for the first word of each text.
    """

    keys: np.ndarray
    per_row: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, order: int, n_segments: int) -> "Grams":
        """Extract n-grams up to ``order`` from ``texts``, which must not contain nulls."""
        words = Words.of(pc.ascii_lower(texts))
        ngram_hashes = tokens = np.insert(
            words.hashes() | 1, lengths_to_offsets(words.per_row)[1:], _END
        )
        _, positions = expand_run_lengths(words.per_row + 1)
        keys = [tokens]
        unused_bits = 64 - _BITS_IN_SEGMENT - (n_segments - 1).bit_length()
        for n in range(2, order + 1):
            ngram_hashes = combine_hashes(np.roll(ngram_hashes, 1), tokens)
            keys.append(
                np.where(
                    positions + 2 >= n, ngram_hashes >> unused_bits << unused_bits, 0
                )
            )
        return cls(np.stack(keys), words.per_row + 1)


@dataclass(frozen=True)
class NgramModel:
    """Materialised Bloom filter ``segments`` and their totals.

    Each segment stores its filter in ``bits``, the sorted keys of its unigrams and frequent n-grams
    in ``listed``, and their exact counts in ``counts``.
    """

    segments: DataFrame
    order: int
    bits_per_entry: int
    segment_text_bytes: int
    n_segments: int
    filter_bytes: int
    n_tokens: int
    n_types: int

    def listed(self) -> DataFrame:
        """Return the ``key`` and ``count`` of each n-gram whose exact count is stored."""
        return self.segments.selectExpr(
            "inline(arrays_zip(listed, counts)) AS (key, count)"
        )


def estimate_segment_count(docs_df: DataFrame, segment_text_bytes: int) -> int:
    """Estimate the number of segments needed from the total text size in bytes."""
    return (
        1
        + (docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // segment_text_bytes
    )


def _count_batch_ngrams(order: int, n_segments: int, batches: Batches) -> Iterator[Run]:
    for batch in rebatch_by_bytes(batches, size=BATCH_BYTES):
        keys = Grams.of(batch["text"], order, n_segments).keys
        unique_keys, counts = np.unique(keys[keys != 0], return_counts=True)
        yield Run(unique_keys, counts.view(np.uint64))


def _build_segment(bits_per_entry: int, batches: Batches) -> Batches:
    """Build a segment, merging incrementally so memory scales with distinct keys, not runs."""
    buffered_runs, n_unmerged = [], 0
    for row in iter_rows(batches):
        buffered_runs.append(Run.of(row))
        n_unmerged += max(row["n"].as_py(), 64)
        if n_unmerged >= PAIRS_IN_MEMORY:
            buffered_runs = [merged(buffered_runs, add_up=True)]
            n_unmerged = 0
    if not buffered_runs:
        return
    keys, counts, _ = merged(buffered_runs, add_up=True)
    counts = counts.view(np.int64)
    is_unigram = keys & 1 == 1
    bits = build_filter(keys, counts, bits_per_entry)
    exact_mask = is_unigram | (counts >= MIN_EXACT_COUNT)
    columns = {
        "segment": row["segment"].as_py(),
        "bits": bits.tobytes(),
        "n_bytes": bits.nbytes,
        "n_tokens": counts[is_unigram].sum(),
        "n_types": is_unigram.sum(),
        "listed": keys[exact_mask].view(np.int64),
        "counts": counts[exact_mask],
    }
    yield pa.RecordBatch.from_pylist([columns])


def count_ngrams(
    docs_df: DataFrame,
    order: int = 2,
    bits_per_entry: int = 12,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> NgramModel:
    """Count all n-grams up to ``order`` in the ``text`` column, without pruning.

    The filter is sized to its contents, so its false positive rate (about 1% at 12 bits per entry)
    is the same for any corpus. Rows are not deduplicated; null or empty text adds one end token.
    """
    if order < 1 or bits_per_entry < 1:
        raise ValueError("the order and the bits per entry must be positive")
    n_segments = estimate_segment_count(docs_df, segment_text_bytes)
    count_fn = partial(_count_batch_ngrams, order, n_segments)
    runs_df = shuffle_runs(
        docs_df.select(sanitize_text()), count_fn, n_segments, add_up=True
    )
    segments_df = materialize(
        runs_df.mapInArrow(partial(_build_segment, bits_per_entry), _SEGMENT_SCHEMA)
    )
    totals = (
        segments_df.groupBy().sum("n_bytes", "n_tokens", "n_types").fillna(0).first()
    )
    return NgramModel(
        segments_df, order, bits_per_entry, segment_text_bytes, n_segments, *totals
    )
