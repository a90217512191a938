"""Test jobs on small tables against manually calculated results."""

import math

from pytest import approx

from cohortscan import ScanOptions, associate
from cohortscan.plans import quality, reports, scans, stages, summaries
from cohortscan.plans.defaults import MYOPIA
from tests.serial import legacy_firth_beta
from tests.support import create_df, rows_of, score, utc

# Effect size and standard error for frequencies 3/8 vs. 1/8 with four samples per arm.
BETA, SE = 1.55869128, 1.43693534


def arms(cases, controls) -> list[tuple]:
    return [(MYOPIA.cases, sid) for sid in cases] + [
        (MYOPIA.controls, sid) for sid in controls
    ]


def lines(**files: list[tuple]) -> list[tuple]:
    """Build result_lines rows from each file's (variant, beta, se, log10p) records."""
    records = [(name, record) for name, rows in files.items() for record in rows]
    return [
        (n, name, "{},0.1,9,0.1,9,{},{},{}".format(*r))
        for n, (name, r) in enumerate(records)
    ]


def approx_rows(*rows: tuple) -> list:
    return [approx(row, abs=1e-7) for row in rows]


QC_CALLS = [
    (1, "1_1_A_G", "het", 10, 30, 1),
    (1, "1_2_A_C", "het", 20, 30, 1),
    (1, "1_1_A_G", "hom", 30, 19, 2),
    (1, "1_2_A_C", "het", None, 30, 2),
    (1, "1_3_C_T", "het", 40, None, 2),
    (2, "1_1_A_G", "het", 50, 20, 3),
    (3, None, "no_call", 7, 0, 4),
]


def test_variant_qc_metrics(spark, biobank):
    assert rows_of(
        quality.variant_qc(spark, biobank(genotype_calls=QC_CALLS))
    ) == approx_rows(
        ("1_1_A_G", 1, 1, 1, 1 / 2, 1 / 3, 3, 30, 1 / 3),
        ("1_2_A_C", 2, 1, 0, 1 / 6, -1 / 5, 2, 20, 0),
        ("1_3_C_T", 2, 1, 0, 1 / 6, -1 / 5, 1, 40, 1),
    )


def test_sample_qc_metrics(spark, biobank):
    assert rows_of(
        quality.sample_qc(spark, biobank(genotype_calls=QC_CALLS))
    ) == approx_rows(
        (1, 2, 25, 3, 2, 2 / 3, 2, False),
        (2, 1, 50, 1, 0, 1, None, False),
        (3, 1, 7, 0, 0, None, None, False),
    )


def test_replicate_concordance(spark, biobank):
    result_df = quality.replicate_concordance(spark, biobank(genotype_calls=QC_CALLS))
    assert rows_of(result_df) == approx_rows((1, 2, 1, 3, 2, 1, 1 / 3))


def test_sex_check_and_sex_chromosome_frequencies(spark, biobank):
    types = {1: "hom", 2: "het", 3: "hom"}
    input_dir = biobank(
        genotype_calls=[
            (sid, f"X_{bp}_A_C", types[sid]) for sid in types for bp in (1, 2, 3)
        ]
        + [(1, "Y_1_A_C", "hom"), (3, "Y_1_A_C", "hom")],
        participants=[(1, "M"), (2, "F"), (3, "F"), (4, "M")],
        cohort_members=arms([1, 2], [3, 4]),
    )
    assert rows_of(quality.sex_check(spark, input_dir)) == [
        (1, "M", 3, 0, 1, "M", False),
        (2, "F", 3, 3, 0, "F", False),
        (3, "F", 3, 0, 1, "M", True),
        (4, "M", 0, 0, 0, None, False),
    ]
    assert rows_of(quality.sex_chromosome_frequencies(spark, input_dir))[
        2:
    ] == approx_rows(
        ("X_3_A_C", 2, 3, 2 / 3, 2, 3, 2 / 3), ("Y_1_A_C", 1, 1, 1, 0, 1, 0)
    )


def test_centre_effect_scan_includes_centre_without_calls(spark, biobank):
    input_dir = biobank(
        genotype_calls=[(1, "v", "hom"), (2, "v", "het"), (5, "v", "hom")],
        participants=[
            (n, None, None, centre) for n, centre in enumerate([*"aabb", None], 1)
        ],
    )
    assert rows_of(quality.centre_effect_scan(spark, input_dir)) == approx_rows(
        ("a", "v", 2, 0.75, 0, 4.8, score(4.8)), ("b", "v", 2, 0, 0.75, 4.8, score(4.8))
    )


def test_gene_burden(spark, biobank):
    carriers = {"stop": [0, 1], "shift": [1, 100], "common": [2, 3, 4], "mild": [5]}
    effects = ["stop_gained", "frameshift", "stop_gained", "missense"]
    input_dir = biobank(
        genotype_calls=[
            (sid, name) for name, sample_ids in carriers.items() for sid in sample_ids
        ],
        variant_annotations=[
            (name, 7, effect) for name, effect in zip(carriers, effects)
        ],
        genes=[(7, "G", "1", 1, 2)],
        cohort_members=arms(range(100), range(100, 200)),
    )
    beta = math.log(2.5 * 99.5 / 98.5 / 1.5)
    se = math.sqrt(1 / 2.5 + 1 / 98.5 + 1 / 1.5 + 1 / 99.5)
    expected = (7, "G", 2, 2, 1, beta, se, score((beta / se) ** 2))
    assert rows_of(scans.gene_burden_scan(spark, input_dir)) == approx_rows(expected)


def test_ancestry_stratified_scan(spark, biobank):
    # Case vs. control allele counts: 3/4 vs. 1/4 in stratum "n", 1/2 vs. 1/2 in stratum "s".
    input_dir = biobank(
        genotype_calls=[(1, "v", "hom"), (2, "v"), (3, "v"), (5, "v"), (6, "v")],
        participants=[
            (n, None, None, None, ancestry) for n, ancestry in enumerate("nnnnss", 1)
        ],
        cohort_members=arms([1, 2, 5], [3, 4, 6]),
    )
    actual = rows_of(scans.ancestry_stratified_scan(spark, input_dir))
    assert actual == approx_rows(("v", 11 / 3, 21 / 19, score(21 / 19)))


def test_phenome_wide_scan_uses_participants_without_diagnosis_as_controls(
    spark, biobank
):
    diagnoses = [["D", "D"], ["D", None], ["D"], ["D"], [], [], [], [], None]
    input_dir = biobank(
        genotype_calls=[(0, "v", "hom"), (1, "v"), (4, "v"), (8, "v")],
        participants=[(n, *[None] * 5, codes) for n, codes in enumerate(diagnoses)],
    )
    expected = ("D", "v", 3 / 8, 4, 1 / 8, 4, BETA, SE, score((BETA / SE) ** 2))
    assert rows_of(scans.phenome_wide_scan(spark, input_dir)) == approx_rows(expected)


def test_allele_harmonization_and_meta_analysis(spark, biobank):
    site_rows = [
        ("a", "1_1_A_C", 3 / 8, 16, 1 / 8, 16, None),
        ("b", "1_1_A_C", 1 / 8, 4, 3 / 8, 4, None),
        ("c", "chr1_1_c_a", 5 / 8, 4, None, 4, 3 / 4),
    ]
    input_dir = biobank(
        freq_summaries=[
            (n, "t", *row, utc(2024, 1, 1)) for n, row in enumerate(site_rows)
        ]
    )
    flipped = rows_of(summaries.allele_harmonization(spark, input_dir))[2]
    assert flipped == (2, "flipped", "1_1_A_C", 3 / 8, None, 1 / 4)

    # The sites' weights are 4, 1 and 1, and their effects +BETA, -BETA and +BETA.
    for job, n_sites, weight, net_weight in [
        (summaries.meta_analysis, 2, 5, 3),
        (summaries.harmonized_meta_analysis, 3, 6, 4),
    ]:
        chi2 = (net_weight * BETA / SE) ** 2 / weight
        q = weight * (BETA / SE) ** 2 - chi2
        pooled = (
            net_weight * BETA / weight,
            SE / weight**0.5,
            q,
            1 - (n_sites - 1) / q,
            score(chi2),
        )
        assert rows_of(job(spark, input_dir)) == approx_rows(
            ("t", "1_1_A_C", n_sites, *pooled)
        )


def test_multiple_testing_correction_and_genomic_control(spark, biobank):
    # The p-values are 0.001, 0.03, 0.032 and 1; the chi-square statistics are 9, 4, 1 and 0.
    log10ps = [-math.log10(p) for p in (0.001, 0.03, 0.032, 1)]
    input_dir = biobank(
        result_lines=lines(f=list(zip("abcd", (3, -2, 1, 0), [1] * 4, log10ps)))
    )
    adjusted_df = reports.fdr_adjustment(spark, input_dir).selectExpr(
        "variant_id", "pow(10, -log10q)", "pow(10, -log10p_bonferroni)", "is_discovery"
    )
    assert rows_of(adjusted_df) == approx_rows(
        ("a", 0.004, 0.004, True),
        ("b", 0.128 / 3, 0.12, True),
        ("c", 0.128 / 3, 0.128, True),
        ("d", 1, 1, False),
    )
    inflation = 2.5 / 0.4549364231
    expected = ("f", "a", 9, inflation, 9 / inflation, score(9 / inflation))
    assert rows_of(reports.genomic_control(spark, input_dir))[:1] == approx_rows(
        expected
    )


def test_significant_loci_and_nearest_genes(spark, biobank):
    hits = {"1_100_A_C": 8, "1_500100_A_C": 9, "1_700000_A_C": 1.3, "1_1000101_A_C": 8}
    input_dir = biobank(
        result_lines=lines(f=[(name, 1, 1, log10p) for name, log10p in hits.items()]),
        genes=[
            (1, "IN", "1", 50, 100),
            (2, "NEXT", "1", 600_000, 700_000),
            (3, "FAR", "2", 1, 9),
        ],
    )
    assert rows_of(reports.significant_loci(spark, input_dir)) == [
        ("f", "1", 100, 500_100, 2, "1_500100_A_C", 9),
        ("f", "1", 1_000_101, 1_000_101, 1, "1_1000101_A_C", 8),
    ]
    assert rows_of(
        reports.hit_genes(spark, input_dir).select("distance", "symbol", "variant_id")
    ) == [
        (0, "IN", "1_100_A_C"),
        (99_900, "NEXT", "1_500100_A_C"),
        (300_101, "NEXT", "1_1000101_A_C"),
    ]


def test_polygenic_scores(spark, biobank):
    input_dir = biobank(
        result_lines=lines(f=[("a", 2, 1, 5), ("b", -1, 1, 5), ("c", 9, 1, 1)]),
        genotype_calls=[(1, "a", "hom"), (1, "a", "het"), (1, "b"), (2, "c")],
        participants=[(1,), (2,)],
    )
    actual = rows_of(reports.polygenic_scores(spark, input_dir))
    assert actual == approx_rows(("f", 1, 2, 3, 1), ("f", 2, 0, 0, -1))


def test_empty_cohort_has_size_zero(spark, biobank):
    input_dir = biobank(
        cohorts=[("draft", "Draft", [])], cohort_members=[("a", 1), ("a", 1)]
    )
    assert rows_of(stages.cohort_sizes(spark, input_dir)) == [
        ("a", 1, 2),
        ("draft", 0, 0),
    ]


def legacy_beta(spark, row: tuple, max_steps: int | None = None) -> float:
    schema = (
        "freq_cases double, n_cases bigint, freq_controls double, n_controls bigint"
    )
    options = ScanOptions(firth=True, compat=True, max_steps=max_steps)
    return associate(create_df(spark, schema, [row]), options).first().beta


def test_oscillating_legacy_firth_fit_stops_at_step_21(spark):
    row = (0.01, 5, 0.5, 20)
    start = (math.log(5 / 20), -0.49 / (0.402 * 0.598))
    before, at_limit, after = (
        legacy_firth_beta(row, start, steps) for steps in (20, 21, 22)
    )
    assert min(abs(at_limit - before), abs(at_limit - after)) > 0.05
    assert legacy_beta(spark, row) == approx(at_limit, abs=1e-4)


def test_diverging_legacy_firth_fit_halves_initial_values_on_each_restart(spark):
    row = (0.2, 5, 0.95, 100)
    alpha = math.log(5 / 100)
    beta = math.log(22)
    for steps, restart in [(3, (alpha / 2, beta / 2)), (9, (alpha / 4, beta / 4))]:
        assert legacy_beta(spark, row, steps) == approx(
            legacy_firth_beta(row, restart, 1), 1e-5
        )


def row_with_bayes_factor(variant: str, log_factor: float, log10p: float) -> tuple:
    """Build a result record with the given log Bayes factor.

    At a standard error of 0.2, the Bayes factor is exp(z^2 / 4) / sqrt(2).
    """
    return variant, 0.2 * math.sqrt(4 * log_factor + math.log(4)), 0.2, log10p


def test_credible_sets_handle_large_bayes_factors_without_overflow(spark, biobank):
    odds = {
        "1_300000_A_C": 60,
        "1_50000_A_C": 18,
        "1_550000_A_C": 18,
        "1_300001_A_C": 4,
    }
    records = [
        row_with_bayes_factor(name, 5000 + math.log(n), 8 * (n == 60))
        for name, n in odds.items()
    ]
    records += [
        row_with_bayes_factor("1_550001_A_C", 9000, 0),
        ("1_300002_A_C", 1, 0, 0),
    ]
    locus = ("f", "1", 300_000, 300_000, 4)
    input_dir = biobank(result_lines=lines(f=records))
    assert rows_of(reports.credible_sets(spark, input_dir)) == approx_rows(
        (*locus, "1_300000_A_C", 1, 0.6, 0.6),
        (*locus, "1_50000_A_C", 2, 0.18, 0.78),
        (*locus, "1_550000_A_C", 3, 0.18, 0.96),
    )


def test_colocalization(spark, biobank):
    def make_study(*log_factors: float) -> list[tuple]:
        names = ("1_1_A_C", "1_2_A_C", "2_1_A_C", "2_2_A_C", "1_3_A_C")
        return [
            row_with_bayes_factor(name, value, 8)
            for name, value in zip(names, log_factors)
        ]

    study_a = make_study(math.log(9000), math.log(1000), 4000, 1, 50)
    study_b = make_study(math.log(10), math.log(90), 1, 4000)
    weights = (1, 1, 0.01, 0.0082, 1.8)
    input_dir = biobank(result_lines=lines(a=study_a, b=study_b))
    assert rows_of(reports.colocalization(spark, input_dir)) == approx_rows(
        ("a", "b", "1", 1, 2, 2, *(weight / sum(weights) for weight in weights)),
        ("a", "b", "2", 1, 2, 2, 0, 0, 0, 1, 0),
    )


def test_ld_score_regression(spark, biobank):
    # Two identical markers, a third uncorrelated with both, and a fourth outside the LD window.
    carriers = {10: [1, 2], 20: [1, 2], 1_000_010: [1, 3], 2_000_011: [1, 3]}
    names = [f"1_{bp}_A_C" for bp in carriers]
    input_dir = biobank(
        participants=[(1,), (2,), (3,), (4,)],
        marker_panel=[(name, "1", bp) for name, bp in zip(names, carriers)],
        genotype_calls=[
            (sid, f"1_{bp}_A_C") for bp, ids in carriers.items() for sid in ids
        ],
        result_lines=lines(
            f=[(name, beta, 1, 1) for name, beta in zip(names, (3, 3, 1, 1))],
            g=[(names[0], 2, 1, 1)],
        ),
    )
    # The weights are 2/3, 2/3, 1 and 1, so the weighted means are 0.9 and 4.2.
    coefficients = (4.2 - 0.9 * 64 / 13, 64 / 13)
    assert rows_of(reports.ld_score_regression(spark, input_dir)) == approx_rows(
        ("f", names[2], 0, 1, *coefficients),
        ("f", names[0], 1.5, 9, *coefficients),
        ("f", names[3], 1, 1, *coefficients),
        ("f", names[1], 1.5, 9, *coefficients),
        ("g", names[0], 1.5, 4, None, None),
    )
