"""Tests for scans with no SQL equivalent, validated by brute force and simulation."""

import math
import re
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from cohortscan import Biobank
from cohortscan.functions.logistic import with_genotype_fit
from cohortscan.functions.significance import MAX_LOG10P
from cohortscan.operators import exact_tests, krylov, permutations
from cohortscan.operators.association import with_pooled_frequency
from cohortscan.operators.joins import BROADCAST_SETTING
from cohortscan.operators.mixed_model import (
    fit_background_model,
    scan_against_background,
)
from cohortscan.operators.panel import GenotypeMatrix
from cohortscan.plans import scans
from cohortscan.plans.defaults import MIGRAINE, MYOPIA
from cohortscan.plans.shared_sql import arms
from tests.serial import logistic_regression, mixed_model_chi2
from tests.support import (
    data_dir,
    dosage_matrix,
    create_df,
    physical_plan,
    query_duckdb,
    rows_of,
    score,
)

AUTOSOMAL_MARKER_FILTER = (
    "variant_id IN (SELECT a_id FROM marker_panel WHERE chrom SIMILAR TO '[0-9]+')"
)


def build_study_tables(dosages: dict[str, list[int]], is_case, cohorts=MYOPIA) -> dict:
    """Build genotype calls, a panel of all variants and case/control cohorts (0-based IDs)."""
    return {
        "genotype_calls": [
            (sample_id, name, "hom" if dosage == 2 else "het")
            for name, values in dosages.items()
            for sample_id, dosage in enumerate(values)
            if dosage
        ],
        "marker_panel": [
            (name, name.split("_")[0], int(name.split("_")[1])) for name in dosages
        ],
        "cohort_members": [
            (cohorts[not case], sample_id) for sample_id, case in enumerate(is_case)
        ],
    }


def exact_log10p(p: Fraction) -> float:
    return min(math.log10(p.denominator) - math.log10(p.numerator), MAX_LOG10P)


def test_genotype_fit_matches_logistic_regression_on_small_tables(spark):
    dosage_counts = [
        counts for counts in product((0, 1, 9), (0, 2, 40), (0, 1, 5)) if any(counts)
    ]
    schema = "cases array<bigint>, controls array<bigint>"
    df = create_df(spark, schema, product(dosage_counts, dosage_counts))
    for arm in ("cases", "controls"):
        size_expr = f"{arm}[0] + {arm}[1] + {arm}[2] AS n_{arm}"
        df = df.selectExpr(
            "*", size_expr, f"({arm}[1] / 2 + {arm}[2]) / n_{arm} AS freq_{arm}"
        )

    for row in with_genotype_fit(with_pooled_frequency(df)).collect():
        cases = np.repeat([0, 1, 2], row.cases)
        controls = np.repeat([0, 1, 2], row.controls)
        expected = (None, None)
        if cases.max() > controls.min() and controls.max() > cases.min():
            design = np.vander(np.append(cases, controls), 2, increasing=True)
            outcome = np.arange(len(design)) < len(cases)
            expected = approx(logistic_regression(design, outcome), abs=1e-8)
        assert (row.beta_observed, row.se_observed) == expected, row


def test_hardy_weinberg_test_matches_exact_fractions(spark, monkeypatch):
    monkeypatch.setattr(exact_tests, "_CHUNK", 7)
    counts = [
        (9, 1, 0),
        (0, 0, 5),
        (0, 6, 0),
        (2, 2, 2),
        (3, 0, 1),
        (90, 5, 5),
        (1, 30, 300),
    ]
    counts += [(400, 10, 400), (700, 0, 700)]
    counts_df = create_df(
        spark, "n_ref bigint, n_het bigint, n_hom bigint, variant_id string", counts
    )

    def weight(n_ref: int, n_het: int, n_hom: int) -> int:
        return (
            2**n_het
            * math.comb(n_ref + n_het + n_hom, n_het)
            * math.comb(n_ref + n_hom, n_hom)
        )

    actual = rows_of(exact_tests.hardy_weinberg_test(counts_df))
    assert [row[:3] for row in actual] == sorted(counts)
    for n_ref, n_het, n_hom, _, log10p in actual:
        shifts = range(-min(n_ref, n_hom), n_het // 2 + 1)
        weights = [
            weight(n_ref + shift, n_het - 2 * shift, n_hom + shift) for shift in shifts
        ]
        p = Fraction(
            sum(w for w in weights if w <= weight(n_ref, n_het, n_hom)), sum(weights)
        )
        assert log10p == approx(exact_log10p(p), abs=1e-9)


@pytest.mark.parametrize(("n_cases", "n_controls"), [(400, 100_000), (3, 5), (0, 9)])
def test_carrier_test_matches_exact_fractions(spark, n_cases, n_controls):
    candidates = product((0, 1, 3, 60, 390), (0, 1, 5, 900))
    counts = [(a, b) for a, b in candidates if a <= n_cases and b <= n_controls]
    counts_df = create_df(
        spark,
        "case_carriers bigint, control_carriers bigint, variant_id string",
        counts,
    )
    actual = rows_of(exact_tests.carrier_test(counts_df, n_cases, n_controls))
    assert [row[:2] for row in actual] == counts
    for a, b, _, _, log10p in actual:
        outcomes = range(a + b + 1)
        weights = [
            math.comb(n_cases, x) * math.comb(n_controls, a + b - x) for x in outcomes
        ]
        p = Fraction(2 * min(sum(weights[: a + 1]), sum(weights[a:])), sum(weights))
        assert log10p == approx(max(exact_log10p(p), 0), abs=1e-8)


@pytest.mark.parametrize("supplied", [True, False])
def test_adjusted_scan_matches_individual_level_regression(spark, awkward, supplied):
    folder = data_dir("sf0.01") if supplied else awkward
    samples = query_duckdb(
        folder,
        f"""FROM {arms(MYOPIA, disjoint=True)} JOIN participants USING (sample_id)
            WHERE sex IN ('F', 'M') AND birth_year IS NOT NULL AND ancestry IS NOT NULL
            QUALIFY count(DISTINCT is_case) OVER (PARTITION BY ancestry) = 2""",
    ).to_pandas()
    dosages = dosage_matrix(folder, samples.sample_id, AUTOSOMAL_MARKER_FILTER)
    covariates = [
        pd.get_dummies(samples.ancestry),
        samples.sex == "F",
        samples.birth_year / 100 - 19,
    ]

    actual = rows_of(scans.covariate_adjusted_scan(spark, folder))
    assert [row[0] for row in actual] == sorted(
        dosages.columns[dosages.mean().between(0.1, 1.9)]
    )
    for name, *values in actual:
        design = np.column_stack([*covariates, dosages[name]]).astype(float)
        beta, se = logistic_regression(design, samples.is_case.to_numpy(float))
        assert values == approx(
            [len(samples), beta, se, score((beta / se) ** 2)], abs=1e-7
        )


def test_adjusted_scan_has_no_estimate_for_separated_or_collinear_markers(
    spark, biobank
):
    rng = np.random.default_rng(1)
    is_case = np.arange(80) < 40
    is_male = np.arange(80) % 2
    dosages = {
        "1_1_A_C": rng.integers(0, 3, 80),
        "1_2_A_C": np.arange(80) < 15,
        "1_3_A_C": 2 * is_male,
        "1_4_A_C": np.ones(80),
    }
    ancestries = ["only cases"] * 3 + ["north"] * 77
    participants = [
        (n, "FM"[n % 2], 1950 + n % 7, None, ancestries[n]) for n in range(80)
    ]
    folder = biobank(**build_study_tables(dosages, is_case), participants=participants)
    actual = rows_of(scans.covariate_adjusted_scan(spark, folder))
    assert [(row[1], row[2] is None) for row in actual] == [
        (77, False),
        *[(77, True)] * 3,
    ]


@pytest.mark.parametrize("block_samples", [3, 100])
def test_permutation_p_values_approximate_exact_values(
    spark, biobank, monkeypatch, block_samples
):
    monkeypatch.setattr(permutations, "_BLOCK_SAMPLES", block_samples)
    dosages = {
        "1_1_A_C": [2, 2, 1, 1, 0, 0, 1, 0, 0, 0, 0, 0],
        "1_2_A_C": [2, 1, 1, 1, 0, 0, 1, 0, 0, 1, 0, 0],
        "2_1_A_C": [0, 0, 0, 1, 2, 1, 1, 0, 2, 1, 1, 0],
        "X_1_A_C": [0, 2, 0, 0, 0, 2, 0, 0, 2, 0, 0, 0],
    }
    constant_or_rare = {"3_1_A_C": [1] * 12, "3_2_A_C": [1]}
    tables = build_study_tables(dosages | constant_or_rare, np.arange(12) < 4, MIGRAINE)
    labellings = [np.isin(range(12), cases) for cases in combinations(range(12), 4)]
    chi2 = 12 * np.corrcoef(list(dosages.values()), labellings)[:4, 4:] ** 2

    actual = rows_of(scans.permutation_scan(spark, biobank(**tables), draws=20_000))
    assert [row[0] for row in actual] == list(dosages)
    for (_, observed, p_marker, p_study), marker_chi2 in zip(actual, chi2):
        assert observed == approx(marker_chi2[0], abs=1e-9)
        assert p_marker == approx(np.mean(marker_chi2 >= observed - 1e-9), abs=0.015)
        assert p_study == approx(np.mean(chi2.max(0) >= observed - 1e-9), abs=0.015)
        assert 0 < p_marker <= p_study <= 1


def test_permutation_scan_is_invariant_to_tile_size(
    spark, awkward, awkward_reversed, monkeypatch
):
    baseline = rows_of(scans.permutation_scan(spark, awkward))
    monkeypatch.setattr(permutations, "_TILE_MARKERS", 3)
    assert baseline and baseline == rows_of(
        scans.permutation_scan(spark, awkward_reversed)
    )


def test_mixed_model_matches_dense_matrix_reference(spark, awkward):
    samples = query_duckdb(
        awkward,
        f"""SELECT sample_id, is_case, sex, birth_year, ancestry
            FROM {arms(MYOPIA, disjoint=True)} LEFT JOIN participants USING (sample_id)""",
    )
    tables = Biobank(spark, awkward)
    calls_df = tables.table("genotype_calls")
    panel_df = tables.table("marker_panel").where("chrom != 'X'")
    matrix = GenotypeMatrix.build(calls_df, panel_df, spark.createDataFrame(samples))
    background = fit_background_model(matrix.materialized().with_common_markers(0.01))
    actual = (
        scan_against_background(calls_df, background).toPandas().set_index("variant_id")
    )
    actual_exact = scan_against_background(
        calls_df, background, exact_from_z=0
    ).toPandas()

    samples = samples.to_pandas()
    y = samples.is_case.to_numpy(float)
    dosages = dosage_matrix(awkward, samples.sample_id)
    birth_years = samples.birth_year
    covariates = [
        samples.sex == "F",
        samples.sex == "M",
        birth_years.isna(),
        birth_years.fillna(0),
    ]
    x = np.column_stack(
        [np.ones(len(y)), *covariates, pd.get_dummies(samples.ancestry)]
    ).astype(float)
    markers = dosage_matrix(awkward, samples.sample_id, AUTOSOMAL_MARKER_FILTER)
    markers /= np.sqrt(markers.mean() * (1 - markers.mean() / 2) * markers.shape[1])
    variance_ratio = background.heritability / (1 - background.heritability)

    assert sorted(actual.index) == sorted(dosages.columns[dosages.any()])
    for chrom in ("1", "10", "X"):
        z = markers.loc[:, ~markers.columns.str.startswith(f"{chrom}_")].to_numpy()
        precision = np.linalg.inv(np.eye(len(y)) + variance_ratio * z @ z.T)
        weighted_x = precision @ x
        projection = (
            precision - weighted_x @ np.linalg.inv(x.T @ weighted_x) @ weighted_x.T
        )
        residual_var = y @ projection @ y / (len(y) - x.shape[1])
        rows = actual[actual.index.str.startswith(f"{chrom}_")]
        g = dosages[rows.index].to_numpy()
        information = background.calibration * np.linalg.lstsq(x, g)[1]
        np.testing.assert_allclose(
            rows.beta, y @ projection @ g / information / y.var(), atol=1e-6
        )
        np.testing.assert_allclose(
            rows.se, np.sqrt(residual_var / information) / y.var(), atol=1e-6
        )
        rows = actual_exact.set_index("variant_id").loc[rows.index]
        variance = (g * (projection @ g)).sum(0)
        np.testing.assert_allclose(
            rows.beta, y @ projection @ g / variance / y.var(), atol=1e-6
        )
        np.testing.assert_allclose(
            rows.se, np.sqrt(residual_var / variance) / y.var(), atol=1e-6
        )


def run_family_scan(
    spark, biobank, n_markers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simulate 40 families and return dosages, case status and mixed-model chi-square statistics.

    Only marker 0 is causal.
    """
    rng = np.random.default_rng(7)
    family_ids = np.arange(400) // 10
    dosages = rng.binomial(2, rng.beta(2, 4, (40, n_markers))[family_ids])
    liability = (
        1.5 * rng.normal(size=40)[family_ids] + dosages[:, 0] + rng.normal(size=400)
    )
    is_case = liability > np.median(liability)
    names = [f"{1 + n % 20}_{n}_A_C" for n in range(n_markers)]
    folder = biobank(**build_study_tables(dict(zip(names, dosages.T)), is_case))
    results = (
        scans.mixed_model_scan(spark, folder)
        .toPandas()
        .set_index("variant_id")
        .loc[names]
    )
    return dosages, is_case, (results.beta / results.se).to_numpy() ** 2


def test_single_calibration_factor_approximates_exact_per_variant_variance(
    spark, biobank
):
    dosages, is_case, chi2 = run_family_scan(spark, biobank, n_markers=400)
    exact_chi2 = mixed_model_chi2(dosages, is_case, chromosomes=np.arange(400) % 20)
    assert chi2.mean() == approx(exact_chi2.mean(), rel=0.02)
    np.testing.assert_allclose(chi2, exact_chi2, rtol=0.2, atol=0.01)


def test_large_panel_corrects_relatedness_inflation_and_preserves_true_effect(
    spark, biobank
):
    dosages, is_case, chi2 = run_family_scan(spark, biobank, n_markers=2000)
    unadjusted_chi2 = 400 * np.corrcoef(is_case, dosages.T)[0, 2:] ** 2
    assert unadjusted_chi2.mean() > 1.8
    assert chi2[1:].mean() == approx(1, abs=0.25)
    assert chi2.argmax() == 0


def test_background_model_uses_all_markers_of_large_panel(spark, biobank, monkeypatch):
    monkeypatch.setattr(krylov, "_BLOCK_CELLS", 500_000)
    dosages, is_case, chi2 = run_family_scan(spark, biobank, n_markers=3200)
    exact_chi2 = mixed_model_chi2(dosages, is_case, chromosomes=np.arange(3200) % 20)
    assert chi2.mean() == approx(exact_chi2.mean(), rel=0.02)
    np.testing.assert_allclose(chi2, exact_chi2, rtol=0.2, atol=0.01)


def test_rare_variants_stay_calibrated_with_case_control_imbalance(
    spark, biobank, configure
):
    rng = np.random.default_rng(3)
    is_case = np.arange(3200) < 200
    markers = {f"{1 + n % 4}_{n}_A_C": rng.binomial(2, 0.3, 3200) for n in range(12)}
    tables = build_study_tables(markers, is_case)
    carriers = {
        f"9_{n}_A_C": rng.choice(3200, 1 + n % 20, replace=False) for n in range(10_000)
    }
    carriers["planted"] = np.arange(188, 204)
    tables["genotype_calls"] += [
        (sample_id, name) for name, ids in carriers.items() for sample_id in ids
    ]
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    scan_df = scans.mixed_model_scan(spark, biobank(**tables))
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)", physical_plan(scan_df))
    assert set(shuffle_keys) == {"word", "variant_id"}

    actual = scan_df.toPandas().set_index("variant_id")
    non_causal = actual[actual.index.str.startswith("9_")]
    assert ((non_causal.beta / non_causal.se).abs() > 3.29).mean() > 0.005
    assert (non_causal.log10p > 3).mean() < 0.002 and 0.002 < (
        non_causal.log10p > 2
    ).mean() < 0.015
    assert actual.log10p["planted"] > 8


@pytest.mark.parametrize("scale", [None, "sf0.1"])
def test_approx_carrier_counts_are_within_tolerance(spark, awkward, scale):
    folder = data_dir(scale) if scale else awkward
    exact_counts = query_duckdb(
        folder,
        """SELECT DISTINCT gene_id, consequence,
                  count(DISTINCT sample_id) OVER (PARTITION BY gene_id, consequence) AS carriers,
                  count(DISTINCT sample_id) OVER (PARTITION BY gene_id) AS gene_carriers
           FROM genotype_calls JOIN variant_annotations USING (a_id)
           WHERE gene_id IS NOT NULL AND consequence IS NOT NULL ORDER BY 1, 2""",
    )
    actual = rows_of(scans.approx_gene_carriers(spark, folder))
    for row, expected in zip(
        actual, exact_counts.to_pandas().itertuples(index=False), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == approx(expected[2:], rel=0.04)
