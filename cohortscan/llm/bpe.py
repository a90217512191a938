"""Byte-level BPE encoding that applies merges to many documents at once.

Instead of running the merge loop word by word, a task concatenates the distinct words of a batch
into one array and indexes every adjacent token pair. It then processes merges in rank order,
applies each at all its positions in one step, and re-indexes only the neighbours. Words are
encoded independently, so no shuffle is needed and batch size doesn't affect the result.
"""

import base64
import heapq
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortscan.llm.batches import (
    Batches,
    list_lengths,
    lengths_to_offsets,
    slice_by_weight,
    get_bytes_and_offsets,
    rebatch_by_bytes,
)
from cohortscan.llm.corpus import doc_id, sanitize_text
from cohortscan.llm.splitting import PreTokenizer

# Standard byte-level pre-tokenization: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MERGE_BATCH_BYTES = 12 << 20
_IDS_PER_BATCH = 1 << 18
_NONE = -1
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


class Vocabulary:
    """Byte tokens indexed by rank. Adjacent tokens merge if their concatenation has a rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.pattern = pattern
        self.splitter = PreTokenizer(pattern)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ranks = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (1 << 62, _NONE)]).T.copy()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return each pair's merged token ID, or -1 if there is no merge or either input is -1."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


class _MergeState:
    """Words as linked lists of tokens in one array, with a sentinel before and after each word."""

    def __init__(self, vocabulary: Vocabulary, words: pa.BinaryArray):
        data, offsets = get_bytes_and_offsets(words)
        self._vocabulary = vocabulary
        self._borders = offsets + np.arange(len(offsets))
        self._token = np.insert(vocabulary.byte_ranks[data], offsets, _NONE)
        positions = np.arange(len(self._token), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        # Merge rank of the pair starting at each position, and an inverted index by rank.
        self._pending = np.full(len(positions), _NONE, np.int32)
        self._places: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []
        for chunk in np.array_split(
            positions[:-1], 1 + len(positions) // _IDS_PER_BATCH
        ):
            self._index(
                chunk, vocabulary.merged(self._token[chunk], self._token[chunk + 1])
            )

    def _index(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._pending[positions] = ranks
        order = np.flatnonzero(ranks != _NONE)
        order = order[ranks[order].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE)).tolist()
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._queue, rank)
            self._places[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in 'aaa', by keeping every other one from the left."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _enables_earlier_merge(self, positions: np.ndarray, rank: int) -> bool:
        left = self._token[self._before[positions]]
        right = np.append(self._token[self._after[self._after[positions]]], rank)
        ranks = np.append(
            self._vocabulary.merged(left, rank), self._vocabulary.merged(rank, right)
        )
        return bool(((ranks != _NONE) & (ranks < rank)).any())

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        removed = self._after[positions]
        following = self._after[removed]
        self._token[positions] = rank
        self._token[removed] = self._pending[removed] = _NONE
        self._after[positions], self._before[following] = following, positions
        preceding = self._before[positions]
        non_adjacent = np.append(True, preceding[1:] != positions[:-1])
        affected = np.append(positions, preceding[non_adjacent])
        ranks = self._vocabulary.merged(
            self._token[affected], self._token[self._after[affected]]
        )
        self._index(affected, ranks)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token IDs of each word."""
        while self._queue:
            rank = heapq.heappop(self._queue)
            candidates = np.concatenate(self._places.pop(rank))
            valid = np.sort(candidates[self._pending[candidates] == rank])
            if not len(valid):
                continue
            positions = self._without_overlaps(valid)
            if len(positions) > 1 and self._enables_earlier_merge(positions, rank):
                # Only happens with manually extended vocabularies: a lower-rank merge must run
                # between two merges of this rank, so merge only the leftmost pair in each word.
                is_leftmost = np.diff(self._borders.searchsorted(valid), prepend=-1) > 0
                positions = valid[is_leftmost]
                deferred = valid[~is_leftmost]
                self._index(deferred, self._pending[deferred])
            self._merge(positions, rank)
        occupied = np.flatnonzero(self._token != _NONE)
        return pa.ListArray.from_arrays(
            occupied.searchsorted(self._borders), self._token[occupied]
        )


def _encode_words(vocabulary: Vocabulary, words: pa.BinaryArray) -> pa.ListArray:
    """Encode distinct words as token IDs. A word in the vocabulary maps directly to its ID."""
    exact_ids = pc.index_in(words, value_set=vocabulary.tokens)
    exact_id_lists = pa.ListArray.from_arrays(np.arange(len(words) + 1), exact_ids)
    return pc.if_else(
        exact_ids.is_valid(), exact_id_lists, _MergeState(vocabulary, words).run()
    )


def _encode_batches(
    vocabulary: Vocabulary, replay_bytes: int, batches: Batches
) -> Batches:
    for batch in rebatch_by_bytes(batches, size=replay_bytes):
        doc_words = [
            pa.array(doc, pa.string())
            for doc in vocabulary.splitter.words(batch["text"])
        ]
        doc_offsets = lengths_to_offsets([len(words) for words in doc_words])
        words = pa.concat_arrays(doc_words).dictionary_encode()
        del doc_words
        pa.default_memory_pool().release_unused()
        ids = _encode_words(vocabulary, words.dictionary.view(pa.binary()))
        for chunk in slice_by_weight(np.diff(doc_offsets), _IDS_PER_BATCH // 4):
            boundaries = doc_offsets[chunk.start : chunk.stop + 1]
            ids_per_word = ids.take(words.indices[boundaries[0] : boundaries[-1]])
            offsets = lengths_to_offsets(list_lengths(ids_per_word))[
                boundaries - boundaries[0]
            ]
            ids_per_doc = pa.ListArray.from_arrays(offsets, ids_per_word.flatten())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][chunk], "ids": ids_per_doc}
            )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = MERGE_BATCH_BYTES
) -> DataFrame:
    """Tokenize each ``text`` and return ``doc_id`` and token ``ids``, matching tiktoken's output.

    Each match of the split pattern is encoded independently, and ties go to the leftmost pair.
    There are no special tokens. Null or empty text yields no IDs, and an empty table yields no
    rows. Merges run on batches of about ``replay_bytes``; a text is never split across batches.
    """
    input_df = docs.select(doc_id(), sanitize_text())
    return input_df.mapInArrow(
        partial(_encode_batches, vocabulary, replay_bytes), _ENCODED_SCHEMA
    )


def _decode_batches(tokens: pa.BinaryArray, batches: Batches) -> Batches:
    for batch in batches:
        lengths = list_lengths(batch["ids"])
        for chunk in slice_by_weight(lengths, _IDS_PER_BATCH):
            rows = batch[chunk]
            ids = rows["ids"].flatten().fill_null(_NONE).to_numpy()
            token_bytes = tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
            )
            offsets = pa.array(lengths_to_offsets(lengths[chunk]), pa.int32())
            token_lists = pa.ListArray.from_arrays(
                offsets, token_bytes, mask=rows["ids"].is_null()
            )
            yield rows.append_column("decoded", pc.binary_join(token_lists, b""))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token IDs to bytes and return ``doc_id``, ``ids`` and ``decoded``.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown ID, gives null.
    """
    input_df = encoded_df.select(doc_id(), encoded_df["ids"].cast("array<int>"))
    return input_df.mapInArrow(
        partial(_decode_batches, vocabulary.tokens), _DECODED_SCHEMA
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = MERGE_BATCH_BYTES
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one Python worker instead of two."""

    def encode_and_decode(batches: Batches) -> Batches:
        return _decode_batches(
            vocabulary.tokens, _encode_batches(vocabulary, replay_bytes, batches)
        )

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        encode_and_decode, _DECODED_SCHEMA
    )
