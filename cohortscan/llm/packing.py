"""Best-fit bin packing of documents into training sequences, in bulk-synchronous rounds.

When pieces and gaps (unused sequence capacity) are processed in descending size order, best fit
assigns each piece the most recent free gap, like a stack. The stack height in tokens, or *level*,
is a prefix sum over the size histogram, and a piece and its gap share a level. Each round therefore

1. range-partitions pieces and gaps into bands of levels, sorted by length and rank;
2. packs the bands in parallel: each piece is assigned to the smallest gap that fits, lower ranks
   first, and the gap shrinks;
3. lets a piece open a new sequence only if the existing gaps are collectively insufficient, and
   only for the longest such pieces, so that shorter ones can use the new gaps in the next round.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.batches import Batches, to_binary_array, expand_run_lengths
from cohortscan.llm.corpus import doc_id, sanitize_text
from cohortscan.llm.tokenizing import Tokenizer
from cohortscan.operators.ranking import with_rank
from cohortscan.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
BAND_SEQUENCES = 256
_OPENING_SHARE = 0.5
_GOLDEN_STEP = 0.381966
_ROWS_PER_BATCH = 50_000
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "size bigint, rank bigint, is_gap boolean, sequence_id bigint, offset bigint"
)


def _split_batches(tokenizer: Tokenizer, capacity: int, batches: Batches) -> Batches:
    for batch, token_ids, offsets in tokenizer.encode(batches):
        lengths = np.diff(offsets)
        row_idx, piece_idx = expand_run_lengths(-(-lengths // capacity))
        starts = np.maximum(piece_idx * capacity - (-lengths % capacity)[row_idx], 0)
        piece_offsets = np.append(offsets[row_idx] + starts, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(token_ids, piece_offsets),
            }
        )


def split_documents(
    docs_df: DataFrame, tokenizer: Tokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise ``text`` and split documents that exceed ``capacity``, with the short piece first.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text yields one piece with only the end token.
    """
    texts_df = docs_df.select(doc_id(), sanitize_text())
    return texts_df.mapInArrow(
        partial(_split_batches, tokenizer, capacity), _PIECE_SCHEMA
    )


class _OpenSequences:
    """Partially filled sequences in one band, indexed by gap size."""

    def __init__(self):
        self._sizes: list[int] = []
        self._sequences: dict[int, deque] = {}

    def add(self, size: int, sequence_id: int) -> None:
        if size not in self._sequences:
            insort(self._sizes, size)
            self._sequences[size] = deque()
        self._sequences[size].append(sequence_id)

    def take_successor(self, min_size: int) -> tuple[int, int] | None:
        """Remove the smallest gap of at least ``min_size`` and return its size and sequence ID."""
        idx = bisect_left(self._sizes, min_size)
        if idx == len(self._sizes):
            return None
        size = self._sizes[idx]
        sequence_id = self._sequences[size].popleft()
        if not self._sequences[size]:
            del self._sequences[size], self._sizes[idx]
        return size, sequence_id

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return (
            (size, sequence_id)
            for size, queue in self._sequences.items()
            if size
            for sequence_id in queue
        )


def _pack_band(capacity: int, band: Iterable[tuple]) -> Iterator[tuple]:
    """Pack one band. A sequence and its gap are identified by the rank of its first piece."""
    gaps = _OpenSequences()
    for _, size, rank, is_gap, may_open in band:
        if is_gap:
            gaps.add(size, rank)
        elif best_fit := gaps.take_successor(size) or (may_open and (capacity, rank)):
            gap_size, sequence_id = best_fit
            gaps.add(gap_size - size, sequence_id)
            yield size, rank, False, sequence_id, capacity - gap_size
        else:
            yield size, rank, False, None, None
    yield from ((size, sequence_id, True, None, None) for size, sequence_id in gaps)


def _pack_bands(capacity: int, batches: Batches) -> Batches:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    results = chain.from_iterable(
        _pack_band(capacity, band) for _, band in groupby(rows, itemgetter(0))
    )
    names = ("size", "rank", "is_gap", "sequence_id", "offset")
    schema = pa.schema(
        (name, pa.bool_() if name == "is_gap" else pa.int64()) for name in names
    )
    for batch_rows in batched(results, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def _compute_level_ranges(pending_df: DataFrame) -> pa.Table | None:
    """Return the level range for pieces and gaps of each size, or None if no pieces remain.

    There are at most two rows per possible size. Gaps too small for any piece are excluded.
    """
    histogram = pending_df.groupBy("size", "is_gap").count().toArrow()
    histogram = histogram.sort_by([("size", "descending"), ("is_gap", "descending")])
    piece_idx = np.flatnonzero(~histogram["is_gap"].to_numpy())
    if not len(piece_idx):
        return None
    size, is_gap, counts = (
        column.to_numpy() for column in histogram[: piece_idx[-1] + 1].columns
    )
    level_delta = np.where(is_gap, size, -size) * counts
    level = np.cumsum(level_delta) - level_delta
    running_min = np.minimum.accumulate(level)
    longest_uncovered = size[level + level_delta < running_min].max(initial=0)
    open_threshold = np.where(
        size > _OPENING_SHARE * longest_uncovered, running_min, -np.inf
    )
    return pa.table(
        {
            "size": size,
            "is_gap": is_gap,
            "level": level,
            "rise": level_delta,
            "opens_below": open_threshold,
        }
    )


def _run_packing_round(
    pending_df: DataFrame,
    level_ranges: pa.Table,
    round_idx: int,
    capacity: int,
    band_tokens: int,
) -> DataFrame:
    # Distribute same-size items over their level range by hashing their rank. The hash and the band
    # boundaries vary by round, so a piece is not repeatedly separated from its gap.
    level_expr = f"(level + rise * (pmod(xxhash64(rank, {round_idx}), {1 << 48}) + 0.5D) / {1 << 48})"
    band_shift = (0.5 + round_idx * _GOLDEN_STEP) % 1
    lookup_df = F.broadcast(pending_df.sparkSession.createDataFrame(level_ranges))
    banded_df = pending_df.join(lookup_df, ["size", "is_gap"]).selectExpr(
        f"floor({level_expr} / {band_tokens} + {band_shift}D) AS band",
        "size",
        "rank",
        "is_gap",
        f"{level_expr} < opens_below AS may_open",
    )
    sort_cols = ("band", F.desc("size"), F.desc("is_gap"), "rank")
    sorted_df = banded_df.repartitionByRange("band").sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.mapInArrow(partial(_pack_bands, capacity), _PLACEMENT_SCHEMA)
    )


def assign_pieces_to_sequences(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    band_sequences: int = BAND_SEQUENCES,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it by bin packing on ``length``.

    Sequences are contiguous from offset 0 and hold at most ``capacity`` tokens. Existing columns
    with these two names are replaced; all others are preserved. Pieces of equal length are ranked
    by a hash of their columns, so packing is independent of partitioning. Duplicate rows are
    assigned separately, and empty input returns no rows. A length that is null or outside 1 to
    ``capacity`` raises an error. ``band_sequences`` is the band height in sequences, which bounds
    the memory needed to pack a band.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    error_expr = f"raise_error('a piece must have 1 to {capacity} tokens')"
    # Spark cannot hash maps, so cast columns that contain them to strings.
    hashable_exprs = (
        f"{'string' * ('map<' in dtype)}(`{name}`)" for name, dtype in pieces_df.dtypes
    )
    items_df = pieces_df.selectExpr(
        "struct(*) AS item",
        f"bigint(IF(length BETWEEN 1 AND {capacity}, length, {error_expr})) AS size",
        f"xxhash64({', '.join(hashable_exprs)}) AS ticket",
        "spark_partition_id() AS origin",
    )
    ranked_df = with_rank(materialize(items_df), [F.desc("size"), "ticket", "origin"])
    # Pieces over half the capacity cannot share a sequence, so each opens one up front.
    is_large_expr = f"2 * size > {capacity}"
    placement_dfs = [
        ranked_df.filter(is_large_expr).selectExpr(
            "rank", "rank AS sequence_id", "0L AS offset"
        )
    ]
    pending_df = ranked_df.selectExpr(
        f"IF({is_large_expr}, {capacity} - size, size) AS size",
        "rank",
        f"{is_large_expr} AS is_gap",
    )
    for round_idx in count():
        level_ranges = _compute_level_ranges(pending_df)
        if level_ranges is None:
            break
        round_df = _run_packing_round(
            pending_df, level_ranges, round_idx, capacity, band_sequences * capacity
        )
        placement_dfs.append(
            round_df.filter("offset IS NOT NULL").select(
                "rank", "sequence_id", "offset"
            )
        )
        pending_df = round_df.filter("offset IS NULL").select("size", "rank", "is_gap")
    placements_df = reduce(DataFrame.union, placement_dfs)
    return ranked_df.join(placements_df, "rank").select(
        "item.*", "sequence_id", "offset"
    )


def _encode_compressed_pieces(
    tokenizer: Tokenizer, capacity: int, batches: Batches
) -> Batches:
    """Yield pieces with token IDs compressed as byte planes to reduce storage and shuffle size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for pieces in _split_batches(tokenizer, capacity, batches):
        byte_arrays = (
            np.frombuffer(token_ids.as_buffer(), np.uint8)
            for token_ids in pieces["ids"]
        )
        frames = pa.array(
            [compress(arr.reshape(-1, 4).T.tobytes()) for arr in byte_arrays],
            pa.binary(),
        )
        yield pieces.drop_columns("ids").append_column("ids", frames)


def _decompress_batches(batches: Batches) -> Batches:
    decompress = zstandard.ZstdDecompressor().decompress

    def decompress_and_concat(frames: list[bytes]) -> bytes:
        planes = [
            np.frombuffer(decompress(frame), np.uint8).reshape(4, -1)
            for frame in frames
        ]
        return np.hstack(planes).T.tobytes()

    for batch in batches:
        for start in range(0, len(batch), BAND_SEQUENCES):
            rows = batch.slice(start, BAND_SEQUENCES)
            yield rows.set_column(
                1, "ids", pa.array(map(decompress_and_concat, rows["ids"].to_pylist()))
            )


def pack_sequences(
    docs_df: DataFrame, tokenizer: Tokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack documents into training sequences, returning ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` are little-endian uint32 token IDs. The packing rounds use only lengths; token IDs are
    joined back once every piece is assigned. Edge cases are handled as in ``split_documents``.
    """
    texts_df = docs_df.select(doc_id(), sanitize_text())
    pieces_df = texts_df.mapInArrow(
        partial(_encode_compressed_pieces, tokenizer, capacity), _PIECE_SCHEMA
    )
    materialized_df = materialize(
        pieces_df.withColumn("row", F.monotonically_increasing_id())
    )
    placements_df = assign_pieces_to_sequences(
        materialized_df.select("row", "length"), capacity
    ).drop("length")
    sequences_df = (
        materialized_df.join(placements_df, "row")
        .groupBy("sequence_id")
        .agg(
            F.expr("sort_array(collect_list(struct(offset, ids))).ids AS ids"),
            F.expr(
                "sort_array(collect_list(struct(offset, length, doc_id, piece))) AS pieces"
            ),
        )
    )
    return sequences_df.mapInArrow(
        _decompress_batches, sequences_df.withColumn("ids", F.get("ids", 0)).schema
    )
