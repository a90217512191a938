"""Test the logistic mixed model against a dense reference fit and on simulated families."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortscan.functions import family_effects
from cohortscan.functions.significance import MEDIAN_CHI2
from cohortscan.operators import kinship_model
from cohortscan.operators.cohorts import Arms
from cohortscan.operators.kinship_model import Pedigrees, fit_null_model, score_variants
from cohortscan.plans.defaults import GOUT
from cohortscan.plans.population_sql import RELATED_PAIRS
from cohortscan.plans.scans import kinship_adjusted_scan, kinship_logistic_scan
from cohortscan.plans.shared_sql import arms
from tests.support import (
    calls_from_dosages,
    data_dir,
    dosage_matrix,
    create_df,
    query_duckdb,
    score,
)


def reference_glmm_scan(
    kinship: np.ndarray,
    y: np.ndarray,
    dosages: pd.DataFrame,
    covariates=(),
    min_maf: float = 0.001,
) -> pd.DataFrame:
    """Score variants after a dense penalised quasi-likelihood (PQL) fit.

    The fit iterates on the working responses and estimates tau by solving its score equation.
    """
    eta = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    x = np.column_stack([np.ones(len(y)), *covariates]).astype(float)
    prior = np.diag([0] + [0.01] * len(covariates))

    def fit(tau: float) -> tuple[float, np.ndarray, np.ndarray]:
        while True:
            mu = 1 / (1 + np.exp(-eta))
            s = np.linalg.inv(np.diag(1 / (mu * (1 - mu))) + tau * kinship)
            p = s - s @ x @ np.linalg.solve(x.T @ s @ x + prior, x.T @ s)
            step = (y - mu - p @ (eta + (y - mu) / (mu * (1 - mu)))) / (mu * (1 - mu))
            eta[:] += step
            if np.abs(step).max() < 1e-8:
                return (y - mu) @ kinship @ (y - mu) - (p * kinship).sum(), y - mu, p

    tau, previous = 0.0, []
    while (result := fit(tau))[0] > 0 and tau < 2:
        previous, tau = [tau, result[0]], tau + 0.5
    while previous and abs(result[0]) > 1e-8 and (tau < 2 or result[0] < 0):
        previous, tau = [tau, result[0]], tau - result[0] * (tau - previous[0]) / (
            result[0] - previous[1]
        )
        result = fit(tau)
    _, residuals, p = result
    variance = (dosages * (p @ dosages.to_numpy())).sum()
    passes_maf = dosages.mean().between(2 * min_maf, 2 - 2 * min_maf)
    variance = variance.where(passes_maf & (dosages.std() > 0))
    return pd.DataFrame(
        {"tau": tau, "beta": residuals @ dosages / variance, "se": variance**-0.5}
    )


def assert_scan_results_close(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    actual = actual.set_index("variant_id")
    assert sorted(actual.index) == sorted(expected.index)
    np.testing.assert_allclose(
        actual.loc[expected.index, expected.columns], expected, atol=1e-6
    )
    np.testing.assert_allclose(
        actual.log10p, ((actual.beta / actual.se) ** 2).map(score), atol=1e-9
    )


def load_study_data(input_dir: str) -> tuple[np.ndarray, pd.DataFrame, pd.DataFrame]:
    """Return the kinship matrix, attributes and dosages of the cohort members."""
    sql = f"FROM {arms(GOUT, disjoint=True)} LEFT JOIN participants USING (sample_id)"
    members = query_duckdb(input_dir, sql).to_pandas().set_index("sample_id")
    pairs = query_duckdb(input_dir, RELATED_PAIRS).to_pandas()
    sharing = pairs.pivot(index="sample_a", columns="sample_b", values="sharing")
    sharing = (
        sharing.reindex(index=members.index, columns=members.index).fillna(0).to_numpy()
    )
    dosages = dosage_matrix(input_dir, members.index).loc[:, lambda df: df.any()]
    return np.eye(len(members)) + sharing + sharing.T, members, dosages


@pytest.mark.parametrize("tables", ["awkward", "sf0.001"])
def test_logistic_scan_matches_dense_reference(spark, awkward, tables):
    input_dir = awkward if tables == "awkward" else data_dir(tables)
    kinship, members, dosages = load_study_data(input_dir)
    expected = reference_glmm_scan(kinship, members.is_case.to_numpy(float), dosages)
    assert_scan_results_close(
        kinship_logistic_scan(spark, input_dir).toPandas(), expected
    )


@pytest.mark.parametrize("tables", ["awkward", "sf0.001"])
def test_adjusted_scan_matches_dense_reference_with_covariates(spark, awkward, tables):
    input_dir = awkward if tables == "awkward" else data_dir(tables)
    kinship, members, dosages = load_study_data(input_dir)
    birth_years = members.birth_year
    ancestry_dummies = pd.get_dummies(members.ancestry, dummy_na=True)
    covariates = [
        members.sex.map({"M": 0.5, "F": -0.5}).fillna(0),
        ((birth_years - birth_years.mean()) / birth_years.std(ddof=0)).fillna(0),
        *ancestry_dummies.drop(columns=ancestry_dummies.sum().idxmax()).to_numpy().T,
    ]
    expected = reference_glmm_scan(
        kinship, members.is_case.to_numpy(float), dosages, covariates, 0
    )
    actual = kinship_adjusted_scan(spark, input_dir).toPandas()
    assert_scan_results_close(actual.assign(log10p=actual.normal_log10p), expected)
    assert (actual.log10p.isna() == actual.beta.isna()).all()


def scan(
    spark,
    kinship: np.ndarray,
    y: np.ndarray,
    dosages: pd.DataFrame,
    covariates=(),
    **options,
) -> pd.DataFrame:
    members = [
        (n, bool(is_case), not is_case, [x[n] for x in covariates])
        for n, is_case in enumerate(y)
    ]
    schema = "sample_id bigint, is_case boolean, is_control boolean, covariates array<double>"
    members = create_df(spark, schema, members)
    edges = [(a, b, kinship[a, b]) for a, b in np.argwhere(np.triu(kinship, 1))]
    edges = create_df(spark, "sample_a bigint, sample_b bigint, kinship double", edges)
    calls = calls_from_dosages(dosages.to_numpy(), list(dosages))
    calls = create_df(
        spark, "sample_id bigint, a_id string, type string", calls + calls[::3]
    )
    model = fit_null_model(Pedigrees.of(Arms.of(members), edges))
    return score_variants(calls, model, 0.001, **options)


def simulate_case_status(kinship: np.ndarray, tau: float, rng) -> np.ndarray:
    effects = rng.multivariate_normal(
        np.zeros(len(kinship)), tau * kinship, method="eigh"
    )
    return (rng.logistic(size=len(kinship)) < effects - 1).astype(float)


def test_large_family_split_across_tasks_matches_dense_reference(spark, monkeypatch):
    for name, value in {
        "_BUNDLE_MEMBERS": 30,
        "_TRACE_COLUMNS": 40,
        "_SLICE_CALLS": 500,
    }.items():
        monkeypatch.setattr(kinship_model, name, value)
    monkeypatch.setattr(family_effects, "_CELLS_AT_ONCE", 8000)
    rng = np.random.default_rng(1)
    sample_ids = np.arange(300)
    off_diagonal = (
        0.45 * ((sample_ids < 150) | (sample_ids < 260) & (sample_ids % 3 > 0))[1:]
    )
    kinship = np.eye(300) + np.diag(off_diagonal, 1) + np.diag(off_diagonal, -1)
    y = simulate_case_status(kinship, 4, rng)
    dosages = pd.DataFrame(rng.binomial(2, 0.2, (300, 30))).add_prefix("v")
    expected = reference_glmm_scan(kinship, y, dosages)
    assert 0.1 < expected.tau.iloc[0] < 2
    assert_scan_results_close(scan(spark, kinship, y, dosages).toPandas(), expected)


def test_null_variants_are_not_inflated_in_large_sibships(spark):
    rng = np.random.default_rng(2)
    family_ids = np.arange(480) // 16
    parent_alleles = rng.random((30, 2, 2, 600)) < 0.15
    transmitted_idx = rng.integers(0, 2, (480, 2, 1, 600))
    dosages = pd.DataFrame(
        np.take_along_axis(parent_alleles[family_ids], transmitted_idx, 2).sum((1, 2))
    )
    kinship = (np.eye(480) + (family_ids[:, None] == family_ids)) / 2
    y = simulate_case_status(kinship, 4, rng)
    naive_chi2 = len(y) * dosages.corrwith(pd.Series(y)) ** 2
    actual = scan(spark, kinship, y, dosages.add_prefix("v")).toPandas()
    assert naive_chi2.median() / MEDIAN_CHI2 > 1.8
    assert ((actual.beta / actual.se) ** 2).median() / MEDIAN_CHI2 == pytest.approx(
        1, abs=0.2
    )


def test_logistic_scan_matches_hand_computed_result_and_handles_empty_arm(
    spark, biobank
):
    members = [(GOUT[n > 1], n) for n in range(4)]
    input_dir = biobank(genotype_calls=[(0, "v", "hom")], cohort_members=members)
    (actual,) = kinship_logistic_scan(spark, input_dir).collect()
    # All four unrelated samples have residuals of magnitude r and the same diagonal entry s of S.
    # The score is 2r, its variance is 3s, and tau is fitted so that 4r^2 = 3s.
    assert 0 < actual.tau < 2 and actual.beta == pytest.approx(actual.se)
    assert (
        kinship_logistic_scan(spark, biobank(cohort_members=members[:2])).count() == 0
    )


def test_covariates_remove_stratification_despite_collinearity_and_separation(
    spark, monkeypatch
):
    monkeypatch.setattr(kinship_model, "_BUNDLE_MEMBERS", 64)
    rng = np.random.default_rng(3)
    sample_ids = np.arange(400)
    family_ids = np.where(sample_ids < 240, sample_ids // 6, sample_ids)
    group = sample_ids // 12 % 2
    kinship = (np.eye(400) + (family_ids[:, None] == family_ids)) / 2
    effects = rng.multivariate_normal(3.0 * group - 2, 3 * kinship, method="cholesky")
    y = (rng.logistic(size=400) < effects).astype(float)
    dosages = pd.DataFrame(rng.binomial(2, 0.1 + 0.2 * group[:, None], (400, 300)))
    dosages = dosages.add_prefix("v")
    separating_covariate = (1 - y) * (sample_ids % 40 == 0)
    covariates = [group, 1 - group, rng.normal(size=400), separating_covariate]
    actual = scan(spark, kinship, y, dosages, covariates).toPandas()
    assert_scan_results_close(
        actual, reference_glmm_scan(kinship, y, dosages, covariates)
    )
    assert (
        actual.tau[0] > 0.1
        and (len(y) * dosages.corrwith(pd.Series(y)) ** 2).median() > 4
    )
    assert ((actual.beta / actual.se) ** 2).median() / MEDIAN_CHI2 == pytest.approx(
        1, abs=0.3
    )


def test_saddlepoint_p_values_are_accurate_where_normal_approximation_fails(spark):
    n = 1000
    n_cases = 20
    n_carriers = 10
    sample_ids = np.arange(1000)
    carriers = {
        f"v{k}": (sample_ids < k) | (sample_ids >= n - n_carriers + k)
        for k in (2, 3, 4)
    }
    dosages = pd.DataFrame(carriers).astype(int)
    actual = scan(
        spark, np.eye(n), sample_ids < n_cases, dosages, saddlepoint=True
    ).collect()
    n_combinations = [
        math.comb(n_cases, k) * math.comb(n - n_cases, n_carriers - k)
        for k in range(11)
    ]
    assert len(actual) == 3
    for row in actual:
        k = int(row.variant_id[1:])
        mid_p = -math.log10(
            (sum(n_combinations[k:]) - n_combinations[k] / 2) / sum(n_combinations)
        )
        assert (
            row.log10p == pytest.approx(mid_p, abs=0.3)
            and row.normal_log10p > 2 * mid_p
        )


def test_non_finite_covariates_raise_and_empty_arm_returns_no_rows(spark, biobank):
    with pytest.raises(ValueError, match="finite covariates"):
        scan(
            spark,
            np.eye(2),
            np.arange(2),
            pd.DataFrame({"v": [0, 1]}),
            [[1.0, math.nan]],
        )
    assert kinship_adjusted_scan(spark, biobank()).count() == 0


def test_saddlepoint_avoids_false_positives_from_rare_low_risk_carriers(spark):
    actual = kinship_adjusted_scan(spark, data_dir("sf0.01")).toPandas()
    assert (
        actual.log10p.notna().all()
        and (actual.normal_log10p[actual.log10p > 5] > 5).all()
    )
    assert (actual.log10p > 5).sum() < (actual.normal_log10p > 5).sum() / 2
