"""Helpers for working on Arrow batches inside tasks, many rows at a time."""

from collections.abc import Iterator
from itertools import chain, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
_ROW_BYTES = 64
_HASH_ROWS = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs laid end to end, its run and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Cut a sequence into slices that outweigh ``size`` by their last element at most."""
    starts = lengths_to_offsets(weights)[:-1] // size
    cuts = np.flatnonzero(np.diff(starts, prepend=-1))
    return (slice(low, high) for low, high in pairwise([*cuts.tolist(), len(weights)]))


def rebatch_by_bytes(
    batches: Batches, column: str = "text", size: int = BATCH_BYTES
) -> Batches:
    """Regroup rows into batches with about ``size`` bytes of ``column``, to bound memory."""
    held, weight = [], 0
    for batch in batches:
        weights = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        for rows in slice_by_weight(weights, max(size // 8, 1)):
            held.append(batch[rows])
            weight += weights[rows].sum()
            if weight >= size:
                yield pa.concat_batches(held)
                held, weight = [], 0
                # Arrow would otherwise keep what the slab needed, out of numpy's reach.
                pa.default_memory_pool().release_unused()
    if held:
        yield pa.concat_batches(held)
    pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and the offsets that divide them."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data`` between consecutive ``offsets``, which count elements."""
    limits = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, limits, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The number of elements of each list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """The unsigned XXH64 of each string."""
    parts = (
        values.slice(start, _HASH_ROWS) for start in range(0, len(values), _HASH_ROWS)
    )
    items = chain.from_iterable(
        p.cast(pa.binary()).to_numpy(zero_copy_only=False) for p in parts
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, items, repeat(seed)), np.uint64, len(values)
    )


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit numbers, with the constants of SplitMix64."""
    value = first * np.uint64(0x9E3779B97F4A7C15) + second
    value = (value ^ (value >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> 27)) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> 31)


class Words(NamedTuple):
    """The words of many texts end to end. A word is a run of anything but ASCII white space."""

    spelled: pa.StringArray
    row: np.ndarray
    per_row: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Split texts, none of them null."""
        pieces = pc.ascii_split_whitespace(texts)
        spelled = pieces.flatten()
        filled = pc.binary_length(spelled).to_numpy() > 0
        row = np.repeat(np.arange(len(texts)), list_lengths(pieces))[filled]
        return cls(spelled.filter(filled), row, np.bincount(row, minlength=len(texts)))

    def encoded(self) -> tuple[pa.StringArray, np.ndarray]:
        """The distinct words, and each word's place among them."""
        encoded = self.spelled.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        distinct, codes = self.encoded()
        return hash_strings(distinct)[codes]
