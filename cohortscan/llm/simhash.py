"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocking (Manku et al. 2007).

Fingerprints are split into blocks. Two fingerprints within Hamming distance k differ in at most k
blocks, so joining on every combination of all but k blocks finds every such pair.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.batches import (
    Batches,
    Words,
    hash_strings,
    list_lengths,
    lengths_to_offsets,
    slice_by_weight,
    rebatch_by_bytes,
    expand_run_lengths,
)
from cohortscan.llm.buckets import (
    TILE_ROWS,
    self_join_buckets,
    find_spanning_edges,
    with_connected_components,
)
from cohortscan.llm.corpus import doc_id, text_hash, sanitize_text
from cohortscan.operators.joins import lookup_join
from cohortscan.operators.row_masks import AddressableTable
from cohortscan.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_HASH_SEED = 42
# How many unrelated fingerprints may collide on a join key before longer keys are used.
_TARGET_RANDOM_COLLISIONS = 64
_PAIRS_IN_MEMORY = 1 << 20


def _build_shingles(words: Words, width: int) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of all shingles and the number of shingles per text."""
    shingle_counts = np.maximum(words.per_row - width + 1, words.per_row > 0)
    row_ids, positions = expand_run_lengths(shingle_counts)
    starts = lengths_to_offsets(words.per_row)[row_ids] + positions
    word_counts = words.per_row[row_ids]
    word_columns = (
        words.spelled.take(pa.array(starts + k, mask=word_counts <= k))
        for k in range(width)
    )
    return (
        pc.binary_join_element_wise(*word_columns, " ", null_handling="skip"),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    non_empty = shingle_counts > 0
    starts = lengths_to_offsets(shingle_counts)[:-1][non_empty]
    fingerprints = np.zeros(len(shingle_counts), np.uint64)
    for shift in range(0, 64, 8):
        hash_bytes = (hashes >> shift).astype(np.uint8)
        for bit in range(8):
            votes = np.add.reduceat((hash_bytes >> bit) & 1, starts, dtype=np.uint32)
            fingerprints[non_empty] |= (votes > shingle_counts[non_empty] // 2).astype(
                np.uint64
            ) << (shift + bit)
    return fingerprints.view(np.int64)


def _fingerprint_batches(width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        shingles, shingle_counts = _build_shingles(
            Words.of(pc.ascii_lower(batch["text"])), width
        )
        fingerprints = _majority_bits(
            hash_strings(shingles, _HASH_SEED), shingle_counts
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    passthrough_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``passthrough_cols`` and the ``fingerprint`` of each text.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, duplicates included,
    so a tie gives 0. ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a
    single shingle; one that is null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    rows = docs.select(doc_id(), text_hash(), *passthrough_cols, sanitize_text())
    schema = rows.drop("text").schema.add("fingerprint", "long")
    return rows.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under one.

    Larger inputs use more blocks and therefore longer join keys. The pairs found stay the same.
    """
    min_key_bits = (n_fingerprints // _TARGET_RANDOM_COLLISIONS).bit_length()
    n_blocks = max_distance + 1
    while n_blocks < 64 and 64 * (n_blocks - max_distance) // n_blocks < min_key_bits:
        n_blocks += 1
    bit_ranges = pairwise(64 * block // n_blocks for block in range(n_blocks + 1))
    block_masks = [(1 << high) - (1 << low) for low, high in bit_ranges]
    return [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]


def _verify_candidate_pairs(max_distance: int, batches: Batches) -> Batches:
    """Check each candidate pair's Hamming distance and yield spanning edges for the matches."""
    for batch in batches:
        left_sizes = list_lengths(batch["left"])
        costs = left_sizes * np.maximum(left_sizes, list_lengths(batch["right"]))
        for chunk in (
            batch[row_slice] for row_slice in slice_by_weight(costs, _PAIRS_IN_MEMORY)
        ):
            fingerprints = np.concatenate(
                [chunk["left"].flatten(), chunk["right"].flatten()]
            )
            n_left = list_lengths(chunk["left"])
            n_right = list_lengths(chunk["right"])
            row, positions = expand_run_lengths(n_left)
            same_tile = chunk["within"].to_numpy(zero_copy_only=False)[row]
            starts = np.where(
                same_tile,
                lengths_to_offsets(n_left)[row],
                len(row) + lengths_to_offsets(n_right)[row],
            )
            src, offsets = expand_run_lengths(
                np.where(same_tile, positions, n_right[row])
            )
            dst = starts[src] + offsets
            is_match = (
                np.bitwise_count(
                    (fingerprints[src] ^ fingerprints[dst]).view(np.uint64)
                )
                <= max_distance
            )
            a, b = find_spanning_edges(
                fingerprints, np.stack([src[is_match], dst[is_match]])
            )
            yield pa.record_batch({"a": a, "b": b})


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster ``compute_fingerprints`` rows by linking those within ``max_distance`` bits.

    Adds ``component_id``, the smallest ``doc_id`` in the connected component, and ``kept``, which
    is true for that document and its exact duplicate rows. Null ids sort last, and ties are broken
    by ``text_hash`` and then by any remaining columns. Fingerprints are deduplicated before the
    search, so duplicates add no cost to it.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be 0 to 63 bits")
    rows = materialize(fingerprints.withColumnRenamed("fingerprint", "node"))
    columns = fingerprints.drop("fingerprint").columns
    sort_key = f"struct(doc_id IS NULL AS unnamed, {', '.join(columns)})"
    aggregates = (F.expr(f"min({sort_key}) AS senior"), F.expr("count(*) AS copies"))
    nodes = materialize(rows.groupBy("node").agg(*aggregates))
    masks = np.array(build_block_masks(nodes.count(), max_distance), np.uint64).view(
        np.int64
    )
    join_keys = F.array(*(F.col("node").bitwiseAND(mask) for mask in masks.tolist()))
    bucket_entries = nodes.select("node", F.posexplode(join_keys).alias("mask", "key"))
    tiles = self_join_buckets(
        bucket_entries.selectExpr("*", "node AS member"), ["mask", "key"], tile_rows
    )
    edges = tiles.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "a bigint, b bigint"
    )
    # Most documents are their own component's representative and need no entry in the lookup.
    components = with_connected_components(
        nodes.selectExpr("*", "senior AS leader"), edges
    )
    representatives = materialize(
        components.filter("copies > 1 OR leader != senior").select("node", "leader")
    )
    representative_expr = f"coalesce(leader, {sort_key})"
    return lookup_join(rows, representatives, "node", "left").selectExpr(
        *columns,
        "node AS fingerprint",
        f"{representative_expr}.doc_id AS component_id",
        f"{representative_expr} = {sort_key} AS kept",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its fingerprint and near-duplicate cluster.

    Texts that are null or have no words form one cluster. Empty input returns no rows.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, without shuffling ``docs``."""
    table = AddressableTable(docs)
    fingerprints = compute_fingerprints(
        table.select("doc_id", "text"), shingle_words, ("address",)
    )
    return table.without(
        group_fingerprints(fingerprints, max_distance).filter("NOT kept")
    )
