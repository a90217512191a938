"""Imputation of missing genotypes from nearby observed ones (Wen and Stephens 2010).

The dosages in a block of markers are modelled as multivariate normal, and a missing dosage is
replaced by its expectation given the sample's observed dosages in that block. Each block's
covariance is fitted from per-tile sufficient statistics, so models are never collected to the
driver. The statistics are integer-valued, so estimates are reproducible for any sample grouping.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortscan.operators.genome_tiles import Tile, TileShape, build_tiles
from cohortscan.operators.joins import lookup_join
from cohortscan.operators.marker_pairs import PackedPanel
from cohortscan.operators.panel import to_lists, to_matrix
from cohortscan.sources.scratch import materialize

_BLOCK_KEY = ["chrom", "block"]
_BLOCK_VALUES_SCHEMA = "chrom string, block bigint, values array<double>"
# Ridge regularization: add the variance of this many uncorrelated carriers to every marker.
_RIDGE_CARRIERS = 2
_CELLS_AT_ONCE = 1 << 22

Batches = Iterator[pa.RecordBatch]


def _sufficient_statistics(batches: Batches) -> Batches:
    """Yield counts, sums and cross-products per marker pair, over samples observed at both."""
    for tile in Tile.each(batches):
        observed = (~tile.missing).astype(np.float32)
        dosages = observed * tile.dosages
        stats = np.array(
            [observed @ observed.T, dosages @ observed.T, dosages @ dosages.T], float
        )
        yield tile.row.select(_BLOCK_KEY).append_column(
            "values", to_lists(stats.reshape(1, -1))
        )


def fit_normal(stats: np.ndarray) -> np.ndarray:
    """Fit a multivariate normal from the three matrices of sufficient statistics.

    The first row of the result holds the means, and the rest hold the precision matrix.
    """
    n = np.maximum(stats[0], 1)
    means = stats[1] / n
    # Each covariance entry uses a different subset of samples, so eigenvalues can be negative.
    eigvals, eigvecs = np.linalg.eigh(stats[2] / n - means * means.T)
    eigvals = np.maximum(eigvals, -eigvals.min(initial=0)) + _RIDGE_CARRIERS / n.max()
    return np.vstack([np.diag(means), eigvecs / eigvals @ eigvecs.T])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stats = 0
    for batch in batches:
        block_key = batch.select(_BLOCK_KEY)[:1]
        stats = stats + to_matrix(batch["values"]).sum(0)
    n_markers = round(np.sqrt(len(stats) / 3))
    model = fit_normal(stats.reshape(3, n_markers, n_markers))
    yield block_key.append_column("values", to_lists(model.reshape(1, -1)))


def expected_dosages(
    model: np.ndarray, dosages: np.ndarray, missing: np.ndarray
) -> np.ndarray:
    """Return marker-by-sample dosages with missing values set to their conditional expectations."""
    means, precision = model[0], model[1:]
    weighted_residuals = precision @ np.where(missing, 0, dosages - means[:, None])
    imputed = dosages.astype(float)
    n_missing = missing.sum(0)
    for count in np.unique(n_missing[n_missing > 0]):
        sample_idx = np.flatnonzero(n_missing == count)
        for chunk in np.array_split(
            sample_idx, 1 + len(sample_idx) * count**2 // _CELLS_AT_ONCE
        ):
            missing_idx = np.nonzero(missing[:, chunk].T)[1].reshape(-1, count)
            missing_precision = precision[
                missing_idx[:, :, None], missing_idx[:, None, :]
            ]
            shift = np.linalg.solve(
                missing_precision, weighted_residuals[missing_idx, chunk[:, None], None]
            )[..., 0]
            imputed[missing_idx, chunk[:, None]] = np.clip(
                means[missing_idx] - shift, 0, 2
            )
    return imputed


def _impute_tiles(batches: Batches) -> Batches:
    for tile in Tile.each(batches):
        model = np.array(tile.row["values"].flatten()).reshape(-1, len(tile.markers))
        is_own = np.array(tile.markers["is_own"])
        marker_idx, sample_idx = missing_cells = np.nonzero(
            tile.missing & is_own[:, None]
        )
        yield pa.record_batch(
            {
                "sample_id": tile.sample_ids.take(sample_idx),
                "variant_id": tile.markers["variant_id"].take(marker_idx),
                "called_dosage": tile.dosages[missing_cells].astype(np.int32),
                "imputed_dosage": expected_dosages(model, tile.dosages, tile.missing)[
                    missing_cells
                ],
                "mean_dosage": model[0, marker_idx],
            }
        )


def impute(
    panel: PackedPanel,
    missing: DataFrame,
    shape: TileShape = TileShape(markers=96, words=128, flank=32),
) -> DataFrame:
    """Return an ``imputed_dosage`` for each panel ``sample_id`` and ``a_id`` pair in ``missing``.

    An existing ``called_dosage`` for such a pair is reported, but does not affect any estimate or
    ``mean_dosage``, the marker's mean over its observed genotypes.
    """
    tiles = build_tiles(panel, shape, missing)
    stats = tiles.mapInArrow(_sufficient_statistics, _BLOCK_VALUES_SCHEMA)
    models = materialize(
        stats.groupBy(*_BLOCK_KEY).applyInArrow(_fit, _BLOCK_VALUES_SCHEMA)
    )
    return lookup_join(tiles, models, _BLOCK_KEY).mapInArrow(
        _impute_tiles,
        "sample_id bigint, variant_id string, called_dosage int, imputed_dosage double,"
        " mean_dosage double",
    )
