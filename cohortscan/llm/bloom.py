"""The log-frequency Bloom filter of Talbot and Osborne (2007).

A key with count c is inserted once for each level from 0 to floor(log2 c). A lookup probes levels
until one is absent, so errors can only overestimate the count. The probability of overestimating by
k levels is the k-th power of the false positive rate. All bits of an entry are in one 64-bit word,
so each probe is a single memory access.
"""

import numpy as np

from cohortscan.llm.batches import combine_hashes, slice_by_weight, expand_run_lengths

_BITS_PER_PROBE = 5
_MAX_LEVELS = 63
_ENTRIES_PER_BATCH = 1 << 16
# Estimated count by number of levels present: 0, then the midpoints of 1, 2-3, 4-7 and so on.
_COUNT_BY_LEVEL = np.append(0, (3 * 2.0 ** np.arange(_MAX_LEVELS) - 1) / 2)


def _entries(keys: np.ndarray, level, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each key's entry at ``level``."""
    hashes = combine_hashes(keys, level)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter from distinct unsigned 64-bit keys and their positive counts."""
    n_levels = np.frexp(counts)[1]
    words = np.zeros(1 + n_levels.sum() * bits_per_entry // 64, np.uint64)
    for chunk in slice_by_weight(n_levels, _ENTRIES_PER_BATCH):
        key_idx, level = expand_run_lengths(n_levels[chunk])
        np.bitwise_or.at(
            words, *_entries(keys[chunk][key_idx], level.view(np.uint64), len(words))
        )
    return words


def probe_levels(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Count the consecutive levels present in the filter for each key."""
    levels = np.zeros(len(keys), np.uint8)
    present = np.arange(len(keys))
    for level in range(_MAX_LEVELS):
        word_idx, masks = _entries(keys[present], level, len(words))
        present = present[words[word_idx] & masks == masks]
        if not len(present):
            break
        levels[present] = level + 1
    return levels


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Convert the output of ``probe_levels`` to estimated counts."""
    return _COUNT_BY_LEVEL[levels]
