"""Test runs of homozygosity, shared segments and imputation against serial implementations."""

import json
import math
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortscan.functions.loci import AUTOSOMES
from cohortscan.operators.genome_tiles import TileShape
from cohortscan.operators.imputation import expected_dosages
from cohortscan.plans import haplotypes
from cohortscan.plans.shared_sql import CALLS
from tests.support import (
    calls_from_dosages,
    data_dir,
    dosage_matrix,
    query_duckdb,
    rows_of,
    write_biobank,
)

SMALL_TILES = TileShape(markers=7, words=1)


def load_markers_and_dosages(input_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the sorted autosomal markers and their dosages for all samples with calls."""
    panel_query = (
        f"FROM marker_panel WHERE chrom IN {AUTOSOMES} ORDER BY chrom, bp, a_id"
    )
    markers = query_duckdb(input_dir, panel_query).to_pandas()
    samples = query_duckdb(
        input_dir, f"SELECT DISTINCT sample_id FROM {CALLS} ORDER BY 1"
    )[0].to_pylist()
    return markers, dosage_matrix(input_dir, samples).reindex(
        columns=markers.a_id, fill_value=0
    )


@pytest.fixture(scope="module")
def mosaics(spark, tmp_path_factory) -> str:
    """Simulate a biobank from six founder haplotypes, with identical twins and inbred samples."""
    rng = np.random.default_rng(4)
    bp = rng.choice(
        [0, 5_000, 300_000, 40_000_000], 90, p=[0.1, 0.5, 0.3, 0.1]
    ).cumsum()
    panel = [
        (f"m{n:02}", "1" if n < 60 else "2" if n < 89 else "3", bp[n])
        for n in range(90)
    ]
    founders = rng.random((6, 90)) < rng.choice([0, 0.3, 0.5], 90)
    crossovers = (rng.random((2, 300, 90)) < 0.1) | (np.arange(90) == 0)
    founder_indices = (crossovers * rng.integers(0, 6, crossovers.shape)).cumsum(2) % 6
    founder_indices[1, ::11] = founder_indices[0, ::11]
    dosages = founders[founder_indices, np.arange(90)].sum(0)
    dosages[::37] = dosages[0]
    calls = calls_from_dosages(dosages, [name for name, *_ in panel])
    input_dir = tmp_path_factory.mktemp("mosaics")
    return write_biobank(
        input_dir, genotype_calls=[*calls, (999, "elsewhere")], marker_panel=panel
    )


def viterbi(
    dosages: list[int], frequencies: list[float], positions: list[int]
) -> list[int]:
    """Return the most likely states (1 = inside a run), tracking the best full path per state."""
    paths, last_bp = [(0.0, [0]), (-math.inf, [1])], -math.inf
    for g, f, bp in zip(dosages, frequencies, positions):
        decay, p_hwe = (
            math.exp((last_bp - bp) / 1e7),
            [(1 - f) ** 2, 2 * f * (1 - f), f * f][g],
        )
        emissions = [p_hwe, 0.01 * p_hwe + 0.99 * [1 - f, 0, f][g]]
        candidates_by_state = [
            [
                (log_prob + math.log(transition * emissions[state]), [*path, state])
                for log_prob, path in paths
                if (
                    transition := decay * (path[-1] == state)
                    + (1 - decay) * [0.9, 0.1][state]
                )
            ]
            for state in (0, 1)
        ]
        paths, last_bp = [
            max(candidates, key=lambda x: x[0]) for candidates in candidates_by_state
        ], bp
    return max(paths, key=lambda x: x[0])[1][1:]


def reference_homozygosity_runs(input_dir: str) -> list[tuple]:
    markers, dosages = load_markers_and_dosages(input_dir)
    markers["f"] = dosages.mean().to_numpy() / 2
    rows = []
    for chrom, group in markers[np.minimum(markers.f, 1 - markers.f) >= 0.01].groupby(
        "chrom"
    ):
        names, bp = list(group.a_id), list(group.bp)
        for sample, *g in dosages[names].astype(int).itertuples():
            states = viterbi(g, list(group.f), bp)
            segments = groupby(range(len(g)), states.__getitem__)
            runs = [list(run) for in_run, run in segments if in_run]
            rows += [
                (
                    sample,
                    chrom,
                    names[r[0]],
                    bp[r[0]],
                    bp[r[-1]],
                    len(r),
                    sum(g[n] == 1 for n in r),
                )
                for r in runs
            ]
    return sorted(rows)


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_homozygosity_runs_match_serial_viterbi(spark, awkward, tables):
    input_dir = awkward if tables == "awkward" else data_dir(tables)
    assert (
        rows_of(haplotypes.homozygosity_runs(spark, input_dir))
        == reference_homozygosity_runs(input_dir)
        != []
    )


def all_pairs_matches(input_dir: str, min_markers: int) -> list[tuple]:
    markers, dosages = load_markers_and_dosages(input_dir)
    matches = []
    for chrom, group in markers.groupby("chrom"):
        names = list(group.a_id)
        bp = list(group.bp)
        matrix = dosages[group.a_id].to_numpy()
        for sample, row in zip(dosages.index, matrix):
            is_match = (matrix == row) & (dosages.index != sample)[:, None]
            row_idx, bounds = np.nonzero(np.diff(is_match, prepend=False, append=False))
            partners, max_stop = {}, 0
            for partner, start, stop in zip(
                dosages.index[row_idx[::2]], bounds[::2], bounds[1::2]
            ):
                partners.setdefault((start, -stop), []).append(partner)
            for (start, stop), ids in sorted(partners.items()):
                if (stop := -stop) > max_stop and stop - start >= min_markers:
                    segment = (names[start], bp[start], bp[stop - 1], stop - start)
                    matches.append((sample, chrom, *segment, len(ids), min(ids)))
                max_stop = max(max_stop, stop)
    return sorted(matches)


def test_expected_dosages_match_regression_on_observed_dosages():
    rng = np.random.default_rng(0)
    covariance = np.cov(rng.normal(size=(12, 30)))
    means = rng.random(12)
    dosages = rng.integers(0, 3, (12, 50))
    missing = rng.random((12, 50)) < 0.3
    missing[:, 0] = True
    actual = expected_dosages(
        np.vstack([means, np.linalg.inv(covariance)]), dosages, missing
    )
    for imputed, sample_dosages, is_missing in zip(actual.T, dosages.T, missing.T):
        slopes = np.linalg.solve(
            covariance[~is_missing][:, ~is_missing], covariance[~is_missing]
        )
        predicted = means + (sample_dosages - means)[~is_missing] @ slopes
        np.testing.assert_allclose(imputed, predicted.clip(0, 2), atol=1e-9)


def test_imputation_halves_mse_of_mean_baseline(spark, out_dir):
    input_dir = data_dir("sf0.01")
    actual = haplotypes.genotype_imputation(
        spark, input_dir, out_dir=out_dir
    ).toPandas()
    markers, dosages = load_markers_and_dosages(input_dir)
    masked = (dosages.index.to_numpy()[:, None] - markers.bp.to_numpy()) % 20 == 0
    true_dosages = actual.pivot(
        index="sample_id", columns="variant_id", values="true_dosage"
    )
    np.testing.assert_array_equal(
        true_dosages.reindex_like(dosages), dosages.where(masked)
    )
    mse = np.square(actual.imputed_dosage - actual.true_dosage).mean()
    baseline_mse = (
        np.square(dosages - dosages.where(~masked).mean()).to_numpy()[masked].mean()
    )
    assert actual.imputed_dosage.between(0, 2).all() and mse < 0.5 * baseline_mse
    metrics = json.loads(Path(out_dir, "metrics.json").read_text())
    assert list(metrics.values()) == pytest.approx([masked.sum(), mse, baseline_mse])


@pytest.mark.parametrize(
    "job",
    [
        haplotypes.homozygosity_runs,
        haplotypes.shared_segments,
        haplotypes.genotype_imputation,
    ],
)
def test_returns_no_rows_without_calls(spark, biobank, job):
    assert job(spark, biobank(marker_panel=[("m", "1", 5)])).count() == 0
