"""Test polygenic weights against a dense reference solution for each study."""

import numpy as np
import pandas as pd
import pytest

from cohortscan.functions.loci import AUTOSOMES
from cohortscan.operators.results import first_per_variant, records
from cohortscan.plans.reports import ld_aware_weights, mendelian_randomization
from cohortscan.plans.reports_sql import RESULTS_CSV_LOAD
from tests.support import data_dir, dosage_matrix, query_duckdb, rows_of, score

KEY = ["file_name", "variant_id"]


def dense_weights(input_dir: str) -> pd.DataFrame:
    """Compute reference weights by proximal gradient descent on one dense matrix per study."""
    sumstats = query_duckdb(
        input_dir,
        f"""FROM (FROM ({RESULTS_CSV_LOAD}) WHERE log10p IS NOT NULL
                  QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name, variant_id))
            JOIN marker_panel ON a_id = variant_id
            WHERE beta IS NOT NULL AND se > 0 AND n_cases > 0 AND n_controls > 0
                  AND chrom IN {AUTOSOMES} ORDER BY chrom, bp""",
    ).to_pandas()
    dosages = dosage_matrix(
        input_dir, query_duckdb(input_dir, "FROM participants")["sample_id"].to_pylist()
    )
    sumstats = sumstats[sumstats.variant_id.map(dosages.std()) > 0].copy()
    z = sumstats.beta / sumstats.se
    sumstats["marginal_r"] = z / np.sqrt(sumstats.n_cases + sumstats.n_controls + z**2)
    for _, study in sumstats.groupby("file_name"):
        block = (
            ((study.bp.diff() > 500_000) | (study.chrom != study.chrom.shift()))
            .to_numpy()
            .cumsum()
        )
        r = np.corrcoef(dosages[study.variant_id].T) * (block[:, None] == block)
        matrix = 0.9 * r + 0.1 * np.eye(len(study))
        w = np.zeros(len(study))
        step = 1 / np.abs(matrix).sum(0)
        targets = study.marginal_r.to_numpy()
        for _ in range(2000):
            updated_w = w + step * (targets - matrix @ w)
            w = np.sign(updated_w) * np.maximum(np.abs(updated_w) - step * 0.005, 0)
        sumstats.loc[study.index, "std_weight"] = w
    sumstats["weight"] = sumstats.std_weight / sumstats.variant_id.map(
        dosages.std(ddof=0)
    )
    return sumstats.set_index(KEY)[["marginal_r", "std_weight", "weight"]].sort_index()


def assert_matches_dense_weights(actual, input_dir: str) -> None:
    actual = actual.toPandas().set_index(KEY).sort_index()
    expected = dense_weights(input_dir)
    assert list(actual.index) == list(expected.index) and actual.weight.any()
    np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_weights_match_dense_reference_on_edge_cases(spark, awkward):
    assert_matches_dense_weights(ld_aware_weights(spark, awkward), awkward)


def test_mendelian_randomization_matches_hand_computed_effect(spark, biobank):
    exposure = {
        "1_1": (0.2, 9),
        "1_500001": (0.1, 20),
        "1_1000002": (-0.2, 8),
        "2_1": (0.1, 8),
    }
    exposure |= {"2_2": (0.5, 99), "3_1": (0.3, 7.30103)}
    outcome = {"1_1": 9, "1_500001": 0.1, "1_1000002": -0.4, "2_1": 0.9, "3_1": 9}
    lines = [
        ("x", f"{locus}_A_G,,,,,{beta},0.01,{p}")
        for locus, (beta, p) in exposure.items()
    ]
    lines += [("y", f"{locus}_A_G,,,,,{beta},0.1,1") for locus, beta in outcome.items()]
    input_dir = biobank(result_lines=[(n, *line) for n, line in enumerate(lines)])
    # The instruments have Wald ratios 1, 2 and 9, with inverse-variance weights 1, 4 and 1.
    (actual,) = rows_of(mendelian_randomization(spark, input_dir))
    assert actual == pytest.approx(("x", "y", 3, 3, 6**-0.5, 44, 2, score(54)))
