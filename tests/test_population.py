"""Test relatedness, duplicate detection, LD and fitted models against dense reference results."""

import json
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from cohortscan import Biobank
from cohortscan.operators import duplicates, krylov
from cohortscan.operators.models import LdaClassifier, PrincipalComponents
from cohortscan.operators.panel import GenotypeMatrix
from cohortscan.plans import population, population_sql, reports, reports_sql
from tests.awkward import make_edge_case_tables
from tests.serial import greedy_prune
from tests.support import data_dir, dosage_matrix, query_duckdb, rows_of

PANEL_FILTER = "variant_id IN (SELECT a_id FROM marker_panel)"


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else data_dir("sf0.01")


def column(input_dir: str, sql: str) -> list:
    return query_duckdb(input_dir, sql).column(0).to_pylist()


def metrics(out_dir: str) -> dict:
    return json.loads(Path(out_dir, "metrics.json").read_text())


def load_panel_dosages(input_dir: str) -> pd.DataFrame:
    return dosage_matrix(
        input_dir, column(input_dir, "SELECT sample_id FROM participants"), PANEL_FILTER
    )


def compute_pairwise_r2(input_dir: str, window_bp: int) -> dict[tuple[str, str], float]:
    dosages = load_panel_dosages(input_dir)
    standardized = (dosages - dosages.mean()) / dosages.std(ddof=0)
    r = standardized.T @ standardized / len(dosages)
    pairs_sql = f"""SELECT a.a_id, b.a_id FROM marker_panel a JOIN marker_panel b USING (chrom)
               WHERE a.a_id < b.a_id AND abs(a.bp - b.bp) <= {window_bp}"""
    pairs = zip(
        *(ids.to_pylist() for ids in query_duckdb(input_dir, pairs_sql).columns)
    )
    return {(a, b): r.at[a, b] ** 2 for a, b in pairs if a in r and b in r}


def build_genotype_matrix(spark, input_dir: str) -> GenotypeMatrix:
    tables = Biobank(spark, input_dir)
    samples = tables.table("participants").select("sample_id")
    calls = tables.table("genotype_calls")
    markers = tables.table("marker_panel")
    return GenotypeMatrix.build(calls, markers, samples)


def test_unrelated_subset(spark, folder, out_dir):
    related_pairs = query_duckdb(folder, population_sql.RELATED_PAIRS).to_pydict()
    edges = list(zip(related_pairs["sample_a"], related_pairs["sample_b"]))
    degrees = Counter(sample for edge in edges for sample in edge)
    removed = greedy_prune(
        sorted(degrees, key=lambda sample: (degrees[sample], sample)), edges
    )
    samples = column(folder, "SELECT DISTINCT sample_id FROM genotype_calls ORDER BY 1")

    actual = population.unrelated_subset(spark, folder, out_dir=out_dir)
    assert removed
    expected = [(sample, degrees[sample], sample not in removed) for sample in samples]
    assert rows_of(actual) == expected
    saved_cohort = pd.concat(
        map(pd.read_csv, Path(out_dir).glob("cohorts/cohort_id=unrelated/*.csv"))
    )
    assert sorted(saved_cohort.sample_id) == [
        sample for sample in samples if sample not in removed
    ]


def test_duplicate_samples(spark, biobank, monkeypatch):
    monkeypatch.setattr(duplicates, "_SHARD_VARIANTS", 40)
    rng, variant_sets = random.Random(5), {}
    for sample in range(0, 300, 2):
        variant_sets[sample] = set(rng.sample(range(400), 95))
        n_changed = rng.choice([0, 2, 5, 5, 5, 6, 12])
        variant_sets[sample + 1] = set(sorted(variant_sets[sample])[n_changed:]) | set(
            range(1000, 1000 + n_changed)
        )
    variant_sets |= dict.fromkeys(range(1000, 1040), variant_sets[0]) | dict.fromkeys(
        (-1, -2), {3}
    )
    calls = [
        (sample, f"1_{bp}_A_G")
        for sample, variants in variant_sets.items()
        for bp in variants
    ]
    input_dir = biobank(
        genotype_calls=calls + calls[:500] + [(5, None), (7000, None), (7001, None)]
    )

    pairs = combinations(sorted(variant_sets), 2)
    overlaps = (
        (a, b, variant_sets[a] & variant_sets[b], variant_sets[a] | variant_sets[b])
        for a, b in pairs
    )
    jaccard_pairs = {
        (a, b, len(shared), len(shared) / len(union))
        for a, b, shared, union in overlaps
    }
    expected = {pair for pair in jaccard_pairs if pair[3] >= 0.9}
    actual = rows_of(population.duplicate_samples(spark, input_dir))
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert sum(pair[3] == 0.9 for pair in expected) > 50
    assert len(false_negatives) <= 0.05 * sum(pair[3] < 1 for pair in expected)
    assert all(pair[3] < 1 for pair in false_negatives)


def test_ld_pruning(spark, folder):
    dosages = load_panel_dosages(folder)
    mac = np.minimum(dosages.sum(), 2 * len(dosages) - dosages.sum())
    markers = sorted(
        mac.index[50 * mac >= len(dosages)], key=lambda marker: (-mac[marker], marker)
    )
    edges = [
        pair for pair, r2 in compute_pairwise_r2(folder, 500_000).items() if r2 > 0.2
    ]
    removed = greedy_prune(markers, edges)
    expected = [
        (marker, mac[marker], marker not in removed, removed.get(marker))
        for marker in markers
    ]
    assert removed
    assert rows_of(population.ld_pruning(spark, folder)) == sorted(expected)


def test_ld_clumping(spark, folder):
    edges = [
        pair for pair, r2 in compute_pairwise_r2(folder, 250_000).items() if r2 >= 0.5
    ]
    candidates = query_duckdb(
        folder,
        f"""FROM {reports_sql.VARIANTS} WHERE log10p > 1.3 AND {PANEL_FILTER}
            ORDER BY log10p DESC, variant_id""",
    )
    expected = []
    for study, rows in candidates.to_pandas().groupby("file_name"):
        removed = greedy_prune(rows.variant_id, edges)
        lead_ids = [
            removed.get(variant_id, variant_id) for variant_id in rows.variant_id
        ]
        for variant_id, log10p, lead_id in zip(rows.variant_id, rows.log10p, lead_ids):
            expected.append(
                (study, variant_id, log10p, lead_id, lead_ids.count(lead_id))
            )
    assert max(row[-1] for row in expected) > 1
    assert rows_of(reports.ld_clumping(spark, folder)) == sorted(expected)


@pytest.mark.parametrize("cells", [1, 1_000_000])
def test_principal_components_match_dense_svd(
    spark, folder, out_dir, monkeypatch, cells
):
    monkeypatch.setattr(krylov, "_BLOCK_CELLS", cells)
    samples_sql = (
        "FROM participants SEMI JOIN genotype_calls USING (sample_id) ORDER BY 1"
    )
    samples = column(folder, samples_sql)
    dosages = dosage_matrix(
        folder, samples, f"{PANEL_FILTER} AND variant_id SIMILAR TO '[0-9].*'"
    )
    dosages = dosages.loc[:, dosages.mean().between(0.1, 1.9)]
    freq = dosages.mean() / 2
    u, singular_values, _ = np.linalg.svd(
        (dosages - 2 * freq) / np.sqrt(2 * freq * (1 - freq)), False
    )

    actual = population.ancestry_components(spark, folder, out_dir=out_dir).toPandas()
    assert sorted(set(actual.component)) == [1, 2, 3]
    for component, rows in actual.sort_values("sample_id").groupby("component"):
        expected = u[:, component - 1] * singular_values[component - 1]
        assert list(rows.sample_id) == samples
        np.testing.assert_allclose(
            rows.score, expected * np.sign(rows.score @ expected), atol=1e-7
        )
        np.testing.assert_allclose(rows.eigenvalue, np.mean(expected**2))

    saved_model = PrincipalComponents.load(spark, f"{out_dir}/model.json")
    projected = saved_model.project(build_genotype_matrix(spark, folder)).toPandas()
    merged = actual.merge(projected, on=["sample_id", "component"])
    np.testing.assert_allclose(merged.score_x, merged.score_y, atol=1e-9)


def test_ancestry_is_predicted_for_held_out_participants(spark, out_dir):
    input_dir = data_dir("sf0.01")
    predictions = population.ancestry_classifier(spark, input_dir, out_dir=out_dir)
    actual = predictions.toPandas()
    held_out = actual[actual.held_out & actual.ancestry.notna()]
    accuracy = (held_out.ancestry == held_out.predicted_ancestry).mean()
    assert sorted(actual.sample_id) == column(input_dir, "FROM participants ORDER BY 1")
    assert accuracy > 0.9
    assert actual.confidence.between(0.25, 1).all()
    assert metrics(out_dir) == {"held_out_accuracy": approx(accuracy)}

    rescored = LdaClassifier.load(spark, f"{out_dir}/model.json").predict(
        build_genotype_matrix(spark, input_dir)
    )
    expected = predictions.select("sample_id", "predicted_ancestry", "confidence")
    assert rows_of(rescored.select("sample_id", "prediction", "confidence")) == rows_of(
        expected
    )


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, awkward, biobank
):
    tables = {name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    tables["participants"] = [
        (*row[:4], "new") if row[0] % 5 == 0 else row for row in tables["participants"]
    ]
    baseline, perturbed = (
        rows_of(population.ancestry_classifier(spark, input_dir).drop("ancestry"))
        for input_dir in (awkward, biobank(**tables))
    )
    assert baseline == perturbed


def test_risk_model_discriminates_held_out_cases_from_controls(spark, out_dir):
    actual = population.case_risk_model(
        spark, data_dir("sf0.01"), out_dir=out_dir
    ).toPandas()
    held_out = actual[actual.held_out]
    case_risks, control_risks = (
        held_out.risk[held_out.is_case == is_case].to_numpy()
        for is_case in (True, False)
    )
    auc = (np.sign(case_risks[:, None] - control_risks).mean() + 1) / 2
    assert actual.risk.between(0, 1).all()
    assert auc > 0.7
    assert held_out.risk.mean() == approx(held_out.is_case.mean(), abs=0.1)
    assert metrics(out_dir) == {"held_out_auc": approx(auc, abs=1e-3)}
    markers = column(data_dir("sf0.01"), "FROM marker_panel")
    assert sorted(
        LdaClassifier.load(spark, f"{out_dir}/model.json").variant_ids
    ) == sorted(markers)


def test_large_classifier_matches_dense_reference_on_all_markers(
    spark, biobank, monkeypatch
):
    monkeypatch.setattr(krylov, "_BLOCK_CELLS", 50_000)
    n_markers, labels = 3300, np.arange(200) % 3 == 0
    dosages = np.random.default_rng(1).binomial(
        2, 0.02 + 0.02 * labels[:, None], (200, n_markers)
    )
    input_dir = biobank(
        participants=zip(range(200)),
        marker_panel=[(f"1_{bp}_A_C", "1", bp) for bp in range(n_markers)],
        genotype_calls=[
            (n, f"1_{bp}_A_C", "hom" * (dosages[n, bp] - 1))
            for n, bp in np.argwhere(dosages)
        ],
    )
    model = LdaClassifier.fit(
        build_genotype_matrix(spark, input_dir).materialized(), "sample_id % 3 = 0"
    )
    class_means = np.array([dosages[~labels].mean(0), dosages[labels].mean(0)])
    centred = dosages - class_means[labels.astype(int)]
    scaled_mean_diffs = 200 * (class_means - dosages.mean(0)).T
    expected = np.linalg.solve(
        centred.T @ centred + n_markers * np.eye(n_markers), scaled_mean_diffs
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)


def test_equal_dosages_give_equal_risks(spark, awkward):
    risks = (
        population.case_risk_model(spark, awkward)
        .toPandas()
        .set_index("sample_id")
        .risk
    )
    genotypes = dosage_matrix(awkward, risks.index, PANEL_FILTER).apply(tuple, axis=1)
    assert not genotypes.is_unique
    assert risks.groupby(genotypes).nunique().max() == 1


def test_models_handle_empty_training_set(spark, biobank):
    input_dir = biobank(
        participants=[(1,), (5, None, None, None, "north")],
        cohort_members=[("myopia_cases", 5)],
    )
    assert rows_of(population.ancestry_classifier(spark, input_dir)) == [
        (1, None, False, None, None),
        (5, "north", True, None, None),
    ]
    assert rows_of(population.case_risk_model(spark, input_dir)) == [
        (5, True, True, 0.5)
    ]
