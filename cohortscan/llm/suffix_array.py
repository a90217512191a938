"""Suffix array construction for integer sequences using prefix doubling (Manber and Myers 1993)."""

import numpy as np


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start indices of all suffixes, sorted by at least their first ``depth`` symbols."""
    rank = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        next_rank = np.zeros_like(rank)
        next_rank[:-prefix_length] = rank[prefix_length:]
        rank_pairs = rank << 32 | next_rank
        suffix_array = np.argsort(rank_pairs)
        prefix_length *= 2
        if prefix_length >= depth:
            return suffix_array
        rank[suffix_array] = np.cumsum(np.diff(rank_pairs[suffix_array], prepend=0) > 0)


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, capped at ``depth``."""
    padded = np.append(symbols.astype(np.int32), -1)
    lcp = np.zeros(len(suffix_array), np.int32)
    matching = np.arange(1, len(suffix_array))
    for offset in range(depth):
        matching = matching[
            padded[suffix_array[matching] + offset]
            == padded[suffix_array[matching - 1] + offset]
        ]
        lcp[matching] += 1
    return lcp
