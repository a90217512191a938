"""Find the maximal genomic segments on which each sample matches another.

Samples that are identical across a whole chromosome are each other's match partners and need no
search. The distinct sequences of a chromosome are swept with a positional Burrows-Wheeler transform
(PBWT), one block of markers at a time. Partners are counted rather than enumerated, so the cost of
a segment does not depend on how many samples share it.

A sweep holds at most about ``sweep_samples`` sequences. Larger inputs are sharded by anchors: short
windows spaced so that every segment of the minimum length covers one. All samples that share that
segment, or a longer one, have the same dosages in the window, so hashing those dosages sends them
to the same shard. The number of sweeps per sequence then depends only on the markers.

A shard that is still too large is hash-partitioned into batches, and each pair of batches is swept
together. A whole chromosome is batched this way when that is cheaper than sharding by anchor. A
globally maximal segment is also maximal in every sweep where it has a partner, so dropping segments
contained in a longer one gives the exact result.
"""

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.pbwt import Matches, PbwtSweep
from cohortscan.functions.sorted_batches import Batches, groups
from cohortscan.operators.genome_tiles import Tile, TileShape, build_tiles
from cohortscan.operators.joins import (
    lookup_join,
    measure_memory_size,
    repartition_across_cluster,
    summary_join,
)
from cohortscan.operators.marker_pairs import PackedPanel
from cohortscan.sources.scratch import materialize

SWEEP_SAMPLES = 1 << 18

# A shard emits the segments that start between markers ``earliest`` and ``latest``, inclusive.
_SHARD_KEY = ["chrom", "earliest", "latest", "shard"]
_SWEEP_KEY = [*_SHARD_KEY, "batch_a", "batch_b"]
# Include one marker before ``earliest`` to detect segments that start before the shard's range.
_SWEEP_DOSAGES = "substring(dosages, greatest(earliest, 1))"
_SEGMENTS_SCHEMA = """sample_id bigint, chrom string, first bigint, last bigint, in_own_batch bigint,
    in_other_batch bigint, partner_id bigint"""


def _sequences(batches: Batches) -> Batches:
    """Yield the distinct dosage sequences per chromosome and group, with their sample ids.

    Sequences are encoded as one byte per marker.
    """
    for _, tiles in groupby(
        Tile.each(batches), lambda tile: (tile.key("chrom"), tile.key("group"))
    ):
        tile = next(tiles)
        id_order = np.array(pc.sort_indices(tile.sample_ids))
        rows = np.vstack([tile.dosages, *(next_tile.dosages for next_tile in tiles)]).T[
            id_order
        ]
        buffers = [None, pa.py_buffer(rows.tobytes())]
        sequences = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
        encoded = sequences.cast(pa.binary()).dictionary_encode()
        codes = np.array(encoded.indices)
        ids = tile.sample_ids.take(id_order[np.argsort(codes, kind="stable")])
        yield pa.record_batch(
            {
                "chrom": pa.repeat(tile.key("chrom"), len(encoded.dictionary)),
                "dosages": encoded.dictionary,
                "ids": pa.ListArray.from_arrays(
                    np.append(0, np.bincount(codes).cumsum()), ids
                ),
            }
        )


def _group_identical_sequences(tiled: DataFrame) -> DataFrame:
    """Collect the sample ``ids`` with identical ``dosages`` per chromosome and sample group.

    Each row also has the sequence's sample count and two lowest ids across all groups.
    """
    sorted_tiles = repartition_across_cluster(
        tiled, "chrom", "group"
    ).sortWithinPartitions("chrom", "group", "block")
    sequences = sorted_tiles.mapInArrow(
        _sequences, "chrom string, dosages binary, ids array<bigint>"
    )
    window = "OVER (PARTITION BY dosages, chrom)"
    with_counts = sequences.selectExpr(
        "*", f"sum(size(ids)) {window} AS n_alike", f"min(ids[0]) {window} AS lowest"
    )
    next_lowest = (
        f"min(IF(ids[0] = lowest, get(ids, 1), ids[0])) {window} AS next_lowest"
    )
    return materialize(with_counts.selectExpr("*", next_lowest))


def _whole_chromosome_matches(sequence_groups: DataFrame) -> DataFrame:
    shared = sequence_groups.filter("n_alike > 1").selectExpr(
        "*", "length(dosages) - 1L AS last"
    )
    return shared.selectExpr("*", "explode(ids) AS sample_id").selectExpr(
        "sample_id",
        "chrom",
        "0L AS first",
        "last",
        "n_alike - 1 AS in_own_batch",
        "0L AS in_other_batch",
        "IF(sample_id = lowest, next_lowest, lowest) AS partner_id",
    )


def _as_single_shard(sequences: DataFrame) -> DataFrame:
    return sequences.selectExpr(
        "*", "0 AS earliest", "length(dosages) AS latest", "-1L AS shard"
    )


def _split(sequences: DataFrame, min_markers: int, sweep_samples: int) -> DataFrame:
    """Assign sequences to shards, adding the ``_SHARD_KEY`` columns and the shard's ``n_batches``.

    Each sequence goes to one shard per anchor, unless a single shard for its chromosome is cheaper.
    """
    width = min_markers // 2 + 1
    stride = min_markers + 1 - width
    shard_counts = sequences.groupBy("chrom").agg(
        F.expr(f"ceil(4 * count(*) / {sweep_samples}) AS n")
    )
    anchors = f"explode(sequence(0, length(dosages) - {width}, {stride})) AS anchor"
    anchored = (
        summary_join(sequences, shard_counts, "chrom")
        .selectExpr("*", anchors)
        .selectExpr(
            *sequences.columns,
            f"greatest(anchor + 1 - {stride}, 0) AS earliest",
            "anchor AS latest",
            f"pmod(xxhash64(substring(dosages, anchor + 1, {width})), n) AS shard",
        )
    )
    candidates = anchored.unionByName(_as_single_shard(sequences))
    n_batches = (
        f"IF(count(*) > {sweep_samples}, ceil(2 * count(*) / {sweep_samples}), 1)"
    )
    shards = candidates.groupBy(*_SHARD_KEY).agg(
        F.expr(f"{n_batches} AS n_batches"),
        F.expr(f"sum(length({_SWEEP_DOSAGES})) AS n_genotypes"),
    )
    cost = "sum(n_genotypes * greatest(n_batches - 1, 1)) OVER (PARTITION BY chrom, shard < 0)"
    with_cost = shards.selectExpr("*", f"struct({cost}, shard < 0) AS price")
    flagged = with_cost.selectExpr(
        "*", "price = min(price) OVER (PARTITION BY chrom) AS is_cheaper"
    )
    selected_shards = flagged.filter("is_cheaper").select(*_SHARD_KEY, "n_batches")
    return summary_join(candidates, selected_shards, _SHARD_KEY)


class _SequenceIndex:
    """Metadata for the sequences in one sweep, indexed in order of their lowest sample id."""

    def __init__(self, block: pa.RecordBatch):
        self._ids = block["lowest"]
        self._n_alike = np.array(block["n_alike"])
        self._in_first = np.array(block["in_first"])
        self._chrom, self._earliest, self._latest = (
            block[name][0].as_py() for name in _SHARD_KEY[:3]
        )
        self._skipped = max(self._earliest - 1, 0)

    def rows(self, matches: Matches, last_marker: int) -> Batches:
        """Convert matches to segment rows with sample ids and per-batch partner counts."""
        starts = self._skipped + matches.start.astype(np.int64)
        mask = (self._earliest <= starts) & (starts <= self._latest)
        mask &= self._n_alike[matches.sample] == 1
        if not mask.any():
            return
        sample = matches.sample[mask]
        low = matches.low[mask]
        high = matches.high[mask]

        def sum_ranges(sizes: np.ndarray) -> np.ndarray:
            prefix_sums = np.append(0, np.cumsum(sizes[matches.order]))
            return prefix_sums[high + 1] - prefix_sums[low]

        n_matching = sum_ranges(self._n_alike)
        n_first_batch = sum_ranges(self._n_alike * self._in_first)
        n_own_batch = np.where(
            self._in_first[sample], n_first_batch, n_matching - n_first_batch
        )
        yield pa.record_batch(
            {
                "sample_id": self._ids.take(sample),
                "chrom": pa.repeat(self._chrom, len(n_own_batch)),
                "first": starts[mask],
                "last": np.full(len(n_own_batch), self._skipped + last_marker),
                "in_own_batch": n_own_batch - 1,
                "in_other_batch": n_matching - n_own_batch,
                "partner_id": self._ids.take(matches.partner[mask]),
            }
        )


def _sweep_partition(min_markers: int, batches: Batches) -> Batches:
    for _, sweep_batches in groups(batches, *_SWEEP_KEY):
        sequence_index = sweep = None
        for block in (
            pa.concat_batches(list(chunks))
            for _, chunks in groups(sweep_batches, "block")
        ):
            sequence_index = sequence_index or _SequenceIndex(block)
            sweep = sweep or PbwtSweep(len(block), min_markers)
            markers = np.frombuffer(b"".join(block["dosages"].to_pylist()), np.uint8)
            for dosages in markers.reshape(len(block), -1).T.copy():
                last_marker = sweep.n_markers - 1
                yield from sequence_index.rows(sweep.advance(dosages), last_marker)
        yield from sequence_index.rows(sweep.finish(), sweep.n_markers - 1)


def _sweep_shards(
    sharded: DataFrame, min_markers: int, block_markers: int
) -> DataFrame:
    batched = sharded.selectExpr("*", "pmod(xxhash64(lowest), n_batches) AS batch")
    paired = batched.selectExpr("*", "explode(sequence(0L, n_batches - 1)) AS other")
    starts = f"sequence(greatest(earliest, 1), length(dosages), {block_markers})"
    blocks = f"transform({starts}, start -> substring(dosages, start, {block_markers}))"
    paired = paired.filter("other != batch OR n_batches = 1").selectExpr(
        *_SHARD_KEY,
        "least(batch, other) AS batch_a",
        "greatest(batch, other) AS batch_b",
        "batch <= other AS in_first",
        "lowest",
        "n_alike",
        f"posexplode({blocks}) AS (block, dosages)",
    )
    sorted_blocks = repartition_across_cluster(
        paired, *_SWEEP_KEY
    ).sortWithinPartitions(*_SWEEP_KEY, "block", "lowest")
    return sorted_blocks.mapInArrow(
        partial(_sweep_partition, min_markers), _SEGMENTS_SCHEMA
    )


def _drop_contained_segments(segments: DataFrame) -> DataFrame:
    segment_key = ["sample_id", "chrom", "first", "last"]
    merged = (
        segments.repartition("sample_id", "chrom")
        .groupBy(*segment_key)
        .agg(
            F.expr("max(in_own_batch) AS in_own_batch"),
            F.expr("sum(in_other_batch) AS in_other_batch"),
            F.expr("min(partner_id) AS partner_id"),
        )
    )
    max_previous_end = """max(last) OVER (PARTITION BY sample_id, chrom ORDER BY first, last DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return merged.selectExpr("*", f"{max_previous_end} AS reach").filter(
        "last > coalesce(reach, -1)"
    )


def longest_matches(
    panel: PackedPanel,
    min_markers: int,
    sweep_samples: int = SWEEP_SAMPLES,
    shape: TileShape = TileShape(markers=128, words=64),
) -> DataFrame:
    """Find segments of at least ``min_markers`` where a sample's dosages match another sample's.

    Segments contained in a longer segment of the same sample are dropped. ``n_partners`` counts the
    other samples that share the segment, and ``partner_id`` is the lowest of their ids.
    """
    tiled = build_tiles(panel, shape)
    min_markers = max(min_markers, 1)
    sequence_groups = _group_identical_sequences(tiled).filter(
        f"length(dosages) >= {min_markers}"
    )
    sequences = sequence_groups.filter("ids[0] = lowest").select(
        "chrom", "dosages", "lowest", "n_alike"
    )
    oversized_chroms = (
        sequences.groupBy("chrom").count().filter(f"count > {sweep_samples}")
    )
    if panel.n_samples <= sweep_samples or oversized_chroms.isEmpty():
        single_shard = _as_single_shard(sequences).selectExpr("*", "1L AS n_batches")
        segments = _sweep_shards(single_shard, min_markers, shape.markers)
    else:
        sharded = _split(sequences, min_markers, sweep_samples)
        segments = _drop_contained_segments(
            _sweep_shards(sharded, min_markers, shape.markers)
        )
    segments = segments.drop("reach").unionByName(
        _whole_chromosome_matches(sequence_groups)
    )

    blocks = tiled.groupBy("chrom", "block").agg(
        F.expr("any_value(markers) AS markers")
    )
    markers = blocks.selectExpr("chrom", "inline(markers)")
    markers = materialize(markers.select("chrom", "place", "variant_id", "bp"))
    lookup_size = measure_memory_size(markers)
    for endpoint in ("first", "last"):
        marker_lookup = markers.toDF(
            "chrom", endpoint, f"{endpoint}_variant", f"{endpoint}_bp"
        )
        segments = lookup_join(
            segments, marker_lookup, ["chrom", endpoint], size=lookup_size
        )
    return segments.selectExpr(
        "sample_id",
        "chrom",
        "first_variant",
        "first_bp AS start_bp",
        "last_bp AS end_bp",
        "last + 1 - first AS n_markers",
        "in_own_batch + in_other_batch AS n_partners",
        "partner_id",
    )
