"""Check the variance-component gene test against dense matrices and known tail probabilities."""

import math

import numpy as np
import pytest

from cohortscan.functions.chi2_mixture import mixture_log10p
from cohortscan.operators import gene_kernels
from cohortscan.operators.genes import CODING
from cohortscan.plans import scans
from cohortscan.plans.defaults import MYOPIA
from cohortscan.plans.shared_sql import arms
from tests.support import assert_same_rows, data_dir, dosage_matrix, query_duckdb, score


def series_log10p(statistic: float, weights: np.ndarray) -> float:
    """Compute -log10(p) from a chi-square series (Ruben 1962), with coefficients from an FFT."""
    weights = weights[weights > 1e-6 * weights.max()]
    x = statistic / weights.min() / 2
    ratios = weights.min() / weights
    roots = np.exp(2j * np.pi * np.arange(1 << 14) / (1 << 14))
    generating_values = np.sqrt(ratios / (1 - np.outer(roots, 1 - ratios))).prod(1)
    shape = len(weights) / 2 + np.arange(1 << 14)
    log_gamma = math.lgamma(shape[0]) + np.log(shape).cumsum()
    cdf = np.exp(shape * np.log(x) - x - log_gamma)[::-1].cumsum()[::-1]
    return -math.log10(1 - np.fft.fft(generating_values, norm="forward").real @ cdf)


@pytest.mark.parametrize("statistic", [1e-12, 1e-3, 0.5, 1, 4, 45, 900])
def test_mixture_tail_matches_closed_form(statistic):
    assert mixture_log10p(3 * statistic, np.array([3.0, 0])) == pytest.approx(
        score(statistic)
    )
    # Each pair of equal weights gives an exponential variable, so this is a sum of two exponentials.
    exact = statistic / 10 - math.log((5 - 2 * math.exp(-0.15 * statistic)) / 3)
    actual = mixture_log10p(statistic, np.array([5.0, 5, 2, 2]))
    assert actual == pytest.approx(exact / math.log(10), abs=1e-9)


def test_mixture_tail_with_many_weights_matches_series_above_and_below_mean():
    weights = np.append(np.ones(300), [7, 20])
    for statistic in (30, 250, 327, 400, 700):
        expected = series_log10p(statistic, weights)
        assert mixture_log10p(statistic, weights) == pytest.approx(expected, abs=1e-6)
    assert mixture_log10p(0, weights) == 0


def test_blockwise_kernel_eigenvalues_match_dense_solver(monkeypatch):
    monkeypatch.setattr(gene_kernels, "_BLOCK_VARIANTS", 16)
    rng = np.random.default_rng(0)
    dosages = np.zeros((1000, 300))
    dosages[rng.integers(0, 1000, 500), np.arange(500) % 300] = rng.integers(1, 3, 500)
    upper_gram = np.triu(dosages.T @ dosages)
    indices = np.array(upper_gram.nonzero())
    scaled_mean = dosages.sum(0) / np.sqrt(1000)
    actual = gene_kernels.kernel_eigenvalues(indices, upper_gram[*indices], scaled_mean)
    np.testing.assert_allclose(
        actual, np.linalg.eigvalsh(999 * np.cov(dosages.T)), atol=1e-7
    )


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_variance_scan_matches_dense_reference_and_is_symmetric_in_arms(
    spark, awkward, tables
):
    input_dir = awkward if tables == "awkward" else data_dir(tables)
    members = query_duckdb(input_dir, f"FROM {arms(MYOPIA, disjoint=True)}").to_pandas()
    dosages = dosage_matrix(input_dir, members.sample_id)
    y = members.is_case.to_numpy(float)
    freq = dosages.mean() / 2
    weighted = (25 * (1 - freq) ** 24 * (dosages - 2 * freq)).loc[
        :, (freq > 0) & (freq <= 0.01)
    ]
    annotations = query_duckdb(
        input_dir, f"FROM variant_annotations WHERE consequence IN {CODING}"
    ).to_pandas()
    genes = (
        annotations[annotations.a_id.isin(weighted.columns)]
        .groupby("gene_id")
        .a_id.unique()
    )

    result = scans.gene_variance_scan(spark, input_dir).toArrow()
    actual = result.to_pandas().set_index("gene_id")
    assert sorted(actual.index) == list(genes.index) and len(genes) > 3
    for gene, variants in genes.items():
        g = weighted[variants].to_numpy()
        q = np.square(y @ g).sum()
        kernel = y.var() * g.T @ g
        expected = (len(variants), q, series_log10p(q, np.linalg.eigvalsh(kernel)))
        assert tuple(actual.loc[gene]) == pytest.approx(expected, abs=1e-6)
    assert_same_rows(
        scans.gene_variance_scan(spark, input_dir, cohorts=MYOPIA[::-1]), result
    )


def test_variance_scan_detects_opposite_effects_that_cancel_in_burden_test(
    spark, biobank
):
    members = [(MYOPIA[sample % 2], sample) for sample in range(3000)]
    tables = {
        "genotype_calls": [(sample, f"v{sample % 4}", "het") for sample in range(100)],
        "variant_annotations": [(f"v{n}", 1, "frameshift") for n in range(4)],
    }
    input_dir = biobank(**tables, cohort_members=members)
    assert scans.gene_burden_scan(spark, input_dir).first().log10p == 0
    assert scans.gene_variance_scan(spark, input_dir).first().log10p > 15
    single_arm_dir = biobank(**tables, cohort_members=members[::2])
    assert scans.gene_variance_scan(spark, single_arm_dir).count() == 0
