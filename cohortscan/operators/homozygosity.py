"""Runs of homozygosity, detected with a hidden Markov model along each chromosome.

A marker lies either inside a run, where both copies come from one ancestor, or outside. The most
probable state sequence is computed in tiles. The first pass summarizes each tile as the best score
between each pair of boundary states. Chaining those summaries gives each tile the best scores from
the chromosome's start and to its end, and a second pass decodes all tiles in parallel.

Log probabilities are stored in fixed point. Their sums are then exact in any order, so the result
matches sequential Viterbi decoding regardless of tile size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.genome_tiles import TILE_KEY, Tile, TileShape, build_tiles
from cohortscan.operators.joins import repartition_across_cluster
from cohortscan.operators.marker_pairs import PackedPanel
from cohortscan.operators.panel import to_lists, to_matrix

_FIXED_POINT_SCALE = 2.0**32
_LOG_ZERO = -(2**55)
_OUTSIDE, _INSIDE = 0, 1
_TILE_SCORES_SCHEMA = "chrom string, block bigint, group bigint, scores array<bigint>"
_RUN_FRAGMENTS_SCHEMA = """sample_id bigint, chrom string, first_place bigint, first_variant string,
    start_bp bigint, end_bp bigint, n_markers bigint, n_het bigint"""

Batches = Iterator[pa.RecordBatch]


def _fixed_point_log(probabilities: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.maximum(
            np.rint(_FIXED_POINT_SCALE * np.log(probabilities)), _LOG_ZERO
        ).astype(np.int64)


@dataclass(frozen=True)
class HomozygosityHMM:
    """Parameters of the two-state hidden Markov model.

    Attributes:
        share: Prior probability of being inside a run, applied whenever the state is resampled.
        memory_bp: Mean distance in base pairs before the state is resampled.
        error: Probability that a genotype inside a run still follows Hardy-Weinberg proportions.
    """

    share: float = 0.1
    memory_bp: float = 1e7
    error: float = 0.01

    def steps(self, tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return transition scores, emission scores and dosages for each non-flanking marker.

        A marker's transitions are indexed by old and new state, its emissions by state and dosage.
        """
        bp, freq, is_own = (
            np.array(tile.markers[name]) for name in ("bp", "frequency", "is_own")
        )
        resample_prob = -np.expm1(-np.append(np.inf, np.diff(bp)) / self.memory_bp)[
            :, None, None
        ]
        transitions = (1 - resample_prob) * np.eye(2) + resample_prob * [
            1 - self.share,
            self.share,
        ]
        outside = np.column_stack([(1 - freq) ** 2, 2 * freq * (1 - freq), freq**2])
        inside = self.error * outside + (1 - self.error) * np.column_stack(
            [1 - freq, 0 * freq, freq]
        )
        emissions = np.stack([outside, inside], axis=1)
        return (
            _fixed_point_log(transitions[is_own]),
            _fixed_point_log(emissions[is_own]),
            tile.dosages[is_own],
        )


def _viterbi_step(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each state's best score after a transition. The last two axes are state and sample."""
    outside, inside = (
        scores[..., state, None, :] + transitions[state]
        for state in (_OUTSIDE, _INSIDE)
    )
    return np.maximum(outside, inside)


def _summarize_tiles(model: HomozygosityHMM, batches: Batches) -> Batches:
    """Yield each tile's best ``scores``, indexed by preceding state, final state and sample."""
    for tile in Tile.each(batches):
        scores = _fixed_point_log(np.eye(2))[..., None]
        for transitions, emissions, dosages in zip(*model.steps(tile)):
            scores = (
                _viterbi_step(scores, transitions[..., None]) + emissions[:, dosages]
            )
        yield tile.row.select(TILE_KEY).append_column(
            "scores", to_lists(scores.reshape(1, -1))
        )


def _propagate_boundary_scores(blocks: pa.Table) -> pa.Table:
    """Compute each tile's forward and backward boundary scores from a chromosome's summaries."""
    blocks = blocks.sort_by("block")
    tile_scores = to_matrix(blocks["scores"].combine_chunks()).reshape(
        len(blocks), 2, 2, -1
    )
    forward, backward = np.zeros((2, *tile_scores[:, 0].shape), np.int64)
    for block in range(1, len(blocks)):
        forward[block] = _viterbi_step(forward[block - 1], tile_scores[block - 1])
        backward[-1 - block] = _viterbi_step(
            backward[-block], tile_scores[-block].swapaxes(0, 1)
        )
    boundary_scores = np.stack([forward, backward], axis=1).reshape(len(blocks), -1)
    return blocks.select(TILE_KEY).append_column("scores", to_lists(boundary_scores))


def _decode_run_fragments(model: HomozygosityHMM, batches: Batches) -> Batches:
    """Yield the run fragments in each tile.

    A marker is inside a run if the best path through the inside state scores higher than the best
    path through the outside state. Ties are resolved as outside wherever any tied path is outside.
    """
    for tile in Tile.each(batches):
        transitions, emissions, dosages = model.steps(tile)
        forward, backward = np.array(tile.row["scores"].flatten()).reshape(2, 2, -1)
        inside_margin = np.zeros(dosages.shape, np.int64)
        for i in range(len(dosages)):
            forward = (
                _viterbi_step(forward, transitions[i, ..., None])
                + emissions[i][:, dosages[i]]
            )
            inside_margin[i] = forward[_INSIDE] - forward[_OUTSIDE]
        for i in reversed(range(len(dosages))):
            inside_margin[i] += backward[_INSIDE] - backward[_OUTSIDE]
            backward = _viterbi_step(
                backward + emissions[i][:, dosages[i]], transitions[i].T[..., None]
            )

        sample_idx, run_bounds = np.nonzero(
            np.diff(inside_margin.T > 0, prepend=False, append=False)
        )
        sample_idx = sample_idx[::2]
        start = run_bounds[::2]
        stop = run_bounds[1::2]
        het_cumsum = np.pad(dosages == 1, ((1, 0), (0, 0))).cumsum(0)
        markers = tile.markers.filter(tile.markers["is_own"])
        yield pa.record_batch(
            {
                "sample_id": tile.sample_ids.take(sample_idx),
                "chrom": pa.repeat(tile.key("chrom"), len(sample_idx)),
                "first_place": markers["place"].take(start),
                "first_variant": markers["variant_id"].take(start),
                "start_bp": markers["bp"].take(start),
                "end_bp": markers["bp"].take(stop - 1),
                "n_markers": stop - start,
                "n_het": het_cumsum[stop, sample_idx] - het_cumsum[start, sample_idx],
            }
        )


def find_runs(
    panel: PackedPanel,
    model: HomozygosityHMM = HomozygosityHMM(),
    shape: TileShape = TileShape(),
) -> DataFrame:
    """Return each sample's maximal runs of homozygosity, of any length, with their ``n_het``."""
    tiles = build_tiles(panel, replace(shape, flank=1))
    summaries = tiles.mapInArrow(partial(_summarize_tiles, model), _TILE_SCORES_SCHEMA)
    boundary_scores = summaries.groupBy("chrom", "group").applyInArrow(
        _propagate_boundary_scores, _TILE_SCORES_SCHEMA
    )
    scored_tiles = repartition_across_cluster(tiles, *TILE_KEY).join(
        boundary_scores.hint("merge"), TILE_KEY
    )
    fragments = scored_tiles.mapInArrow(
        partial(_decode_run_fragments, model), _RUN_FRAGMENTS_SCHEMA
    )
    # Gaps and islands: fragments of one run are preceded by the same number of outside markers.
    window_sql = "OVER (PARTITION BY sample_id, chrom ORDER BY first_place)"
    with_run_id = fragments.selectExpr(
        "*", f"first_place + n_markers - sum(n_markers) {window_sql} AS run"
    )
    runs = with_run_id.groupBy("sample_id", "chrom", "run").agg(
        F.expr("min_by(first_variant, first_place) AS first_variant"),
        F.expr("min(start_bp) AS start_bp"),
        F.expr("max(end_bp) AS end_bp"),
        F.expr("sum(n_markers) AS n_markers"),
        F.expr("sum(n_het) AS n_het"),
    )
    return runs.drop("run")
