"""Test per-variant fits and statistics against known values and slow, independent references."""

import math
from decimal import Decimal, localcontext
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from cohortscan import ScanOptions, associate
from cohortscan.functions.significance import MAX_LOG10P, log_factorial, with_log10p
from cohortscan.operators.association import (
    fit_converged_legacy_firth,
    with_filter_status,
)
from cohortscan.plans import summaries
from tests.support import create_df, score

ROW_SCHEMA = "n_cases bigint, n_controls bigint, freq_cases double, freq_controls double, place int"
TYPICAL_ROWS = [
    (1000, 1000, 0.30, 0.25),
    (500, 50_000, 0.02, 0.01),
    (5000, 1000, 0.10, 0.15),
    (40, 60, 0.9, 0.7),
]


def table(spark, rows):
    return create_df(
        spark, ROW_SCHEMA, [(*row, index) for index, row in enumerate(rows)]
    )


def scan(spark, rows, **options):
    fits_df = associate(table(spark, rows), ScanOptions(**options))
    return sorted(fits_df.collect(), key=lambda fit: fit.place)


def bisected_beta(n_cases, n_controls, freq_cases, freq_controls) -> float:
    """Solve the two likelihood equations by nested bisection in 40-digit arithmetic."""

    def find_root(func) -> Decimal:
        low, high = Decimal("1e-40"), Decimal("1e40")
        for _ in range(80):
            middle = (low * high).sqrt()
            low, high = (low, middle) if func(middle) > 0 else (middle, high)
        return low

    with localcontext(prec=40):
        n = n_cases + n_controls
        case_alleles = 2 * n_cases * Decimal(freq_cases)
        f = (case_alleles / 2 + n_controls * Decimal(freq_controls)) / n
        genotype_counts = [n * (1 - f) ** 2, 2 * n * f * (1 - f), n * f**2]

        def predict_cases(odds, odds_ratio):
            return [
                count / (1 + 1 / (odds * odds_ratio**g))
                for g, count in enumerate(genotype_counts)
            ]

        def allele_residual(odds_ratio):
            _, hets, homs = predict_cases(
                find_root(lambda odds: sum(predict_cases(odds, odds_ratio)) - n_cases),
                odds_ratio,
            )
            return hets + 2 * homs - case_alleles

        return float(find_root(allele_residual).ln())


def penalised_likelihood(row, alpha: float, beta: float, legacy: bool) -> float:
    n_cases, n_controls, freq_cases, freq_controls = row
    n = n_cases + n_controls
    f = (n_cases * freq_cases + n_controls * freq_controls) / n
    g = np.arange(4)
    genotype_freqs = np.array([(1 - f) ** 2, 2 * f * (1 - f), f**2, 0])
    normaliser = n * genotype_freqs @ np.logaddexp(0, alpha + beta * g)
    log_likelihood = n_cases * (alpha + 2 * freq_cases * beta) - normaliser
    weights = (1 if legacy else genotype_freqs) / np.cosh((alpha + beta * g) / 2) ** 2
    q = weights.sum() * (weights @ g**2) - (4 if legacy else 1) * (weights @ g) ** 2
    return log_likelihood + math.log(abs(q)) / 2


def assert_is_maximum(row, fit, legacy: bool) -> None:
    fitted_likelihood = penalised_likelihood(row, fit.alpha, fit.beta, legacy)
    for da, db in product((-1e-5, 0, 1e-5), repeat=2):
        assert (
            penalised_likelihood(row, fit.alpha + da, fit.beta + db, legacy)
            <= fitted_likelihood
        )


def test_reproduces_published_results(spark):
    # Four rows from an earlier results file: case alleles, control alleles, Beta, SE and log10p.
    published = [
        (7, 7, -0.41751897, 0.53453046, 0.5010114),
        (4, 1, 0.9687953, 1.1180387, 0.7567811),
        (4, 3, -0.1298272, 0.76376766, 0.08416714),
        (2, 1, 0.27564105, 1.2247481, 0.12073011),
    ]
    rows = [(166_120, 109_421, a / 332_240, b / 218_842) for a, b, *_ in published]
    for fit, row in zip(
        scan(spark, rows, min_maf=0, test="lrt", compat=True), published
    ):
        assert (fit.beta, fit.se, fit.log10p) == approx(row[2:], rel=1e-6)
    assert {fit.status for fit in scan(spark, rows)} == {"below_maf"}


@pytest.mark.parametrize(
    ("options", "scores"),
    [
        ({}, [3.38435219, 2.68815192, 10.10863954]),
        ({"test": "lrt"}, [3.40723029, 2.26464204, 9.59026287]),
        ({"test": "lrt", "compat": True}, [4.91291602, 2.27668655, 29.25852212]),
    ],
)
def test_unpenalised_fits_match_known_values(spark, options, scores):
    fits = scan(spark, TYPICAL_ROWS[:3], **options)
    assert [fit.beta for fit in fits] == approx(
        [0.25210547, 0.70339678, -0.46446739], abs=1e-8
    )
    assert [fit.se for fit in fits] == approx(
        [0.07138121, 0.22816617, 0.07140531], abs=1e-8
    )
    assert [fit.log10p for fit in fits] == approx(scores, abs=1e-7)


def test_firth_fits_match_known_values(spark):
    expected_fits = {
        (1000, 1000, 0.30, 0.25): (0.25166469, 0.07137916, 3.37438554),
        (500, 50_000, 0.02, 0.01): (0.72699787, 0.22549461, 2.89822865),
        (4, 4, 0.375, 0.125): (1.05698118, 1.29555810, 0.38238549),
        (1000, 1000, 0.05, 0.0): (5.38190830, 1.42555172, 3.79640989),
    }
    for fit, expected in zip(
        scan(spark, expected_fits, firth=True), expected_fits.values()
    ):
        assert (fit.beta, fit.se, fit.log10p) == approx(expected, abs=1e-7)


@pytest.mark.parametrize("firth", [False, True])
def test_unfitted_rows_are_retained_with_status(spark, firth):
    boundary_status = "ok" if firth else "separated"
    expected_statuses = {
        (1000, 1000, 0.0005, 0.0005): "below_maf",
        (1000, 1000, 0.9995, 0.9995): "below_maf",
        (1000, 1000, 0.0, 0.0): "below_maf",
        (1234, 4321, 0.001, 0.001): "ok",
        (1234, 4321, 0.999, 0.999): "ok",
        (1000, 1000, 0.74, 0.26): "ok",
        (1000, 1000, 0.75, 0.25): boundary_status,
        (1000, 1000, 0.76, 0.24): "separated",
        (1000, 1000, 0.05, 0.0): boundary_status,
        (275_216, 19, 0.99, 1.0): boundary_status,
        (2**62, 2**62, 0.3, 0.3): "ok",
        (0, 1000, 0.1, 0.1): "invalid",
        (-5, 5, 0.1, 0.1): "invalid",
        (1000, None, 0.1, 0.1): "invalid",
        (1000, 1000, math.nan, 0.1): "invalid",
        (1000, 1000, 0.1, 1.01): "invalid",
    }
    fits = scan(spark, expected_statuses, firth=firth, test="lrt")
    assert [fit.status for fit in fits] == list(expected_statuses.values())
    for fit in fits:
        assert {value is None for value in (fit.beta, fit.se, fit.log10p)} == {
            fit.status != "ok"
        }


def test_closed_form_is_accurate_for_extreme_counts(spark):
    rows = [
        *TYPICAL_ROWS,
        (5_000_000, 8_000_000, 1e-7, 1 / 16e6),
        (5_000_000, 8_000_000, 1 - 1e-7, 1 - 3 / 16e6),
        (4_430_355, 8_052_891, 0.51, 6.2e-8),
        (3, 9_000_000, 5 / 6, 0.001),
        (9_000_000, 1, 1 - 1e-7, 0.5),
        (1000, 100_000, 0.9995, 0.3),
    ]
    fits = scan(spark, rows, min_maf=0)
    assert [fit.beta for fit in fits] == approx(
        [bisected_beta(*row) for row in rows], abs=1e-8
    )


SIZES = st.integers(5, 10**6)
FREQUENCIES = st.floats(0.002, 0.998)


@pytest.mark.parametrize("firth", [False, True])
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(SIZES, SIZES, FREQUENCIES, FREQUENCIES), min_size=25, max_size=25
    )
)
def test_swapping_case_control_groups_or_alleles_only_negates_beta(spark, firth, rows):
    swapped = [(n0, n1, f0, f1) for n1, n0, f1, f0 in rows]
    flipped = [(n1, n0, 1 - f1, 1 - f0) for n1, n0, f1, f0 in rows]
    fits = scan(spark, rows + swapped + flipped, firth=firth, test="lrt")
    for fit, recoded_fit in zip(fits[: len(rows)] * 2, fits[len(rows) :]):
        assert fit.status == recoded_fit.status != "not_converged"
        if fit.status == "ok":
            expected = approx((-fit.beta, fit.se, fit.lrt_stat), rel=1e-6, abs=1e-7)
            assert (recoded_fit.beta, recoded_fit.se, recoded_fit.lrt_stat) == expected


def test_equal_frequencies_give_zero_effect_and_larger_samples_reduce_se(spark):
    rows = [(100, 700, 0.3, 0.3), (100, 700, 0.3, 0.2), (900, 6300, 0.3, 0.2)]
    no_effect, small, large = scan(spark, rows, test="lrt")
    assert (no_effect.beta, no_effect.lrt_stat, no_effect.log10p) == (0, 0, 0)
    assert (large.beta, large.se) == approx((small.beta, small.se / 3))


def test_standardizing_scales_beta_and_se_but_not_log10p(spark):
    (unscaled,), (scaled,) = scan(spark, TYPICAL_ROWS[:1]), scan(
        spark, TYPICAL_ROWS[:1], standardized=True
    )
    dosage_std = math.sqrt(2 * 0.275 * 0.725)
    expected = (unscaled.beta * dosage_std, unscaled.se * dosage_std, unscaled.log10p)
    assert (scaled.beta, scaled.se, scaled.log10p) == approx(expected)


def test_log10p_cap_can_be_disabled(spark):
    rows = [(166_120, 109_421, 0.35, 0.25)]
    assert scan(spark, rows)[0].log10p == MAX_LOG10P
    assert scan(spark, rows, max_log10p=None)[0].log10p == approx(1316.771867)


@pytest.mark.parametrize("legacy", [False, True])
def test_firth_fits_maximise_penalised_likelihood(spark, legacy):
    for row, fit in zip(
        TYPICAL_ROWS, scan(spark, TYPICAL_ROWS, firth=True, compat=legacy)
    ):
        assert_is_maximum(row, fit, legacy)


def test_converged_legacy_fit_does_not_cross_penalty_singularity(spark):
    rows = TYPICAL_ROWS + [
        (60, 60, freq * (0.1 + step / 80), freq)
        for freq in (0.1, 0.4)
        for step in range(-3, 30)
    ]
    fits = (
        fit_converged_legacy_firth(with_filter_status(table(spark, rows)))
        .orderBy("place")
        .collect()
    )

    def has_positive_determinant(fit) -> bool:
        g = np.arange(4)
        weights = np.cosh((fit.alpha + fit.beta * g) / 2) ** -2
        return weights.sum() * (weights @ g**2) > 4 * (weights @ g) ** 2

    assert {has_positive_determinant(fit) for fit in fits} == {False, True}
    for row, fit, unpenalised_fit in zip(rows, fits, scan(spark, rows)):
        assert has_positive_determinant(fit) == has_positive_determinant(
            unpenalised_fit
        )
        assert_is_maximum(row, fit, legacy=True)


def test_legacy_scan_fits_same_rows_as_wald_scan(spark, awkward):
    legacy_fits = {
        row.summary_id: row
        for row in summaries.firth_scan_compat(spark, awkward).collect()
    }
    wald_fits = summaries.wald_scan(spark, awkward, min_maf=0.05).collect()
    assert len(legacy_fits) == len(wald_fits)
    for row in wald_fits:
        fit = legacy_fits[row.summary_id]
        assert (fit.beta is None) == (row.beta is None)
        if row.beta is not None and fit.log10p < 300:
            assert fit.log10p == approx(score((fit.beta / fit.se) ** 2), abs=1e-9)


def test_unconverged_standard_firth_fit_returns_no_estimate(spark):
    (fit,) = scan(spark, TYPICAL_ROWS[3:], firth=True, max_steps=1)
    assert (fit.status, fit.beta) == ("not_converged", None)


@pytest.mark.parametrize("steps", [1, 3])
def test_legacy_firth_fit_returns_last_iterate_at_max_steps(spark, steps):
    row = (40, 60, 0.9, 0.7)
    genotype_freqs = np.array([0.22**2, 2 * 0.78 * 0.22, 0.78**2])
    design = np.array([[1, 0], [1, 1], [1, 2]])
    perturbations = 1e-3 * np.eye(2)

    def differentiate(func):
        return (
            lambda theta: np.array(
                [func(theta + h) - func(theta - h) for h in perturbations]
            )
            / 2e-3
        )

    gradient = differentiate(
        lambda theta: penalised_likelihood(row, *theta, legacy=True)
    )
    coefficients = np.array([math.log(40 / 60), 0.2 / (0.78 * 0.22)])
    for _ in range(steps):
        information = (
            design.T
            * (25 * genotype_freqs / np.cosh(design @ coefficients / 2) ** 2)
            @ design
        )
        penalty_hessian = differentiate(gradient)(coefficients) + information
        swapped_information = information - penalty_hessian[::-1, ::-1]
        step_scale = np.linalg.det(swapped_information) / np.linalg.det(
            information - penalty_hessian
        )
        coefficients += step_scale * np.linalg.solve(
            swapped_information, gradient(coefficients)
        )

    (fit,) = scan(spark, [row], firth=True, compat=True, max_steps=steps)
    expected = (*coefficients, math.sqrt(np.linalg.inv(information)[1, 1]))
    assert (fit.alpha, fit.beta, fit.se) == approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    "options",
    [
        {"test": "Wald"},
        {"min_maf": 0.6},
        {"min_maf": math.nan},
        {"tolerance": 0},
        {"max_steps": 0},
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        ScanOptions(**options)


def test_log10p_matches_erfc_without_underflow(spark):
    expected = {x: score(x) for x in np.geomspace(1e-12, 1400, 300).tolist()}
    expected |= {0.0: 0, -1.0: 0, 2000.0: 436.0432737161, math.inf: math.inf}
    scored_df = with_log10p(create_df(spark, "x double", zip(expected)), "x", cap=None)
    assert dict(scored_df.collect()) == approx(expected, abs=1e-10)


def test_log10p_is_null_for_null_or_nan_statistic(spark):
    scored_df = with_log10p(create_df(spark, "x double", [(None,), (math.nan,)]), "x")
    assert [row.log10p for row in scored_df.collect()] == [None, None]


def test_log_factorial(spark):
    counts = [*range(40), 1000, 10**7]
    actual_df = create_df(spark, "k bigint", zip(counts)).selectExpr(
        "k", log_factorial("k")
    )
    assert dict(actual_df.collect()) == approx(
        {k: math.lgamma(k + 1) for k in counts}, rel=1e-13
    )
