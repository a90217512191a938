"""Association scans that extend the standard case-control study."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.loci import AUTOSOMES
from cohortscan.operators import relatives
from cohortscan.operators.adjusted import (
    COVARIATES,
    fit_adjusted_models,
    with_covariate_array,
)
from cohortscan.operators.association import (
    DEFAULT_MIN_MAF,
    ScanOptions,
    associate,
    maf_filter_sql,
)
from cohortscan.operators.cohorts import (
    Arms,
    CohortPair,
    arm_members,
    get_cohort_members,
)
from cohortscan.operators.exact_tests import carrier_test
from cohortscan.operators.frequencies import (
    count_alleles,
    select_dosages,
    frequency_table,
    to_frequencies,
)
from cohortscan.operators.gene_kernels import variance_test
from cohortscan.operators.genes import CODING, burden_test, estimate_carriers
from cohortscan.operators.genotypes import partial_genotype_counts
from cohortscan.operators.kinship_model import (
    MAX_TAU,
    Pedigrees,
    fit_null_model,
    score_variants,
)
from cohortscan.operators.marker_pairs import PackedPanel
from cohortscan.operators.mixed_model import (
    fit_background_model,
    scan_against_background,
)
from cohortscan.operators.panel import GenotypeMatrix
from cohortscan.operators.permutations import permutation_test
from cohortscan.operators.ranking import DEFAULT_SEED
from cohortscan.operators.scans import (
    compare_fits,
    contrast_sexes,
    count_by_stratum,
    frequencies_by_diagnosis,
    mantel_haenszel,
)
from cohortscan.operators.summaries import latest_revisions, pool_controls
from cohortscan.operators.two_markers import (
    condition_on_lead_markers,
    fit_pairwise_interactions,
)
from cohortscan.plans.defaults import GOUT, MIGRAINE, MYOPIA
from cohortscan.sources.outputs import write_partitioned
from cohortscan.sources.results_csv import RESULT_COLUMNS
from cohortscan.sources.scratch import materialize, resolve_output_folder
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank

log = logging.getLogger(__name__)

COMMON_MAF = 0.05


def _disjoint_members(
    biobank: Biobank, cohorts: CohortPair, *attributes: str
) -> DataFrame:
    """Return samples in exactly one arm, with the given participant attributes (null if unknown)."""
    members = arm_members(biobank.table("cohort_members"), cohorts, disjoint=True)
    if not attributes:
        return members
    participants = biobank.table("participants").select("sample_id", *attributes)
    return members.join(participants, "sample_id", "left")


def _autosomal_markers(biobank: Biobank) -> DataFrame:
    return biobank.table("marker_panel").filter(f"chrom IN {AUTOSOMES}")


def one_arm_variants(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = GOUT,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Compute finite Firth estimates for variants in only one arm, which a standard study drops."""
    biobank = Biobank(spark, data_dir, genotypes)
    arms = Arms.of(arm_members(biobank.table("cohort_members"), cohorts))
    frequencies = frequency_table(biobank.calls(), arms, carried_in="one")
    return associate(frequencies, ScanOptions(min_maf=0, firth=True)).selectExpr(
        *RESULT_COLUMNS
    )


def phenome_wide_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Run one study per diagnosis code in a single pass over the genotype calls.

    Results are written partitioned by code. Variants below the MAF threshold are excluded.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    calls = biobank.calls()
    participants = biobank.table("participants")
    frequencies = frequencies_by_diagnosis(calls, participants)
    pooled_freq_sql = (
        "(n_cases * freq_cases + n_controls * freq_controls) / (n_cases + n_controls)"
    )
    results = associate(
        frequencies.filter(maf_filter_sql(pooled_freq_sql, options.min_maf)), options
    )
    path = f"{resolve_output_folder(spark, out_dir, 'phenome')}/results"
    # Rebalance by code so that every task doesn't write a small file for each of thousands of codes.
    rebalanced = results.selectExpr("code", *RESULT_COLUMNS).hint("rebalance", "code")
    return write_partitioned(rebalanced, path, "code")


def sex_stratified_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(),
) -> DataFrame:
    """Fit each variant separately by sex and test for a difference in effect size."""
    biobank = Biobank(spark, data_dir, genotypes)
    sexes = (
        biobank.table("participants")
        .filter("sex IN ('F', 'M')")
        .select("sample_id", "sex")
    )
    arms = Arms.of(
        arm_members(biobank.table("cohort_members"), cohorts).join(sexes, "sample_id")
    )
    labelled_dosages = arms.label(select_dosages(biobank.calls()))
    counts = count_by_stratum(labelled_dosages, arms.members, "sex")
    return contrast_sexes(associate(to_frequencies(counts), options))


def ancestry_stratified_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Run a Mantel-Haenszel test per variant, stratified by ancestry to control for confounding."""
    biobank = Biobank(spark, data_dir, genotypes)
    members = _disjoint_members(biobank, cohorts, "ancestry").filter(
        "ancestry IS NOT NULL"
    )
    partial_counts = partial_genotype_counts(biobank.calls(), members)
    return mantel_haenszel(count_by_stratum(partial_counts, members, "ancestry"))


def external_control_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = GOUT.cases,
    genotypes: str = GENOTYPE_TABLE,
    trait: str = "gout",
    options: ScanOptions = ScanOptions(),
) -> DataFrame:
    """Test in-house cases against control allele frequencies pooled from partner sites."""
    biobank = Biobank(spark, data_dir, genotypes)
    members = get_cohort_members(biobank.table("cohort_members"), cohort)
    arms = Arms.of(members.selectExpr("*", "true AS is_case", "false AS is_control"))
    cases = count_alleles(biobank.calls(), arms).selectExpr(
        "variant_id",
        f"{arms.n_cases}L AS n_cases",
        "try_divide(alleles_cases, 2 * n_cases) AS freq_cases",
    )
    summaries = biobank.table("freq_summaries").filter(F.col("trait") == trait)
    controls = pool_controls(
        latest_revisions(summaries, ["freq_controls", "n_controls"])
    )
    return associate(cases.join(controls, "variant_id"), options).selectExpr(
        *RESULT_COLUMNS
    )


def gene_burden_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Aggregate rare loss-of-function variants by gene and compare carrier counts between arms."""
    biobank = Biobank(spark, data_dir, genotypes)
    arms = Arms.of(_disjoint_members(biobank, cohorts))
    burden = burden_test(biobank.calls(), arms, biobank.table("variant_annotations"))
    annotated = burden.join(biobank.table("genes"), "gene_id", "left")
    return annotated.select("gene_id", "symbol", *burden.columns[1:])


def gene_variance_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    consequences: tuple[str, ...] = CODING,
    max_frequency: float = 0.01,
) -> DataFrame:
    """Test each gene's rare coding variants jointly, regardless of their direction of effect."""
    biobank = Biobank(spark, data_dir, genotypes)
    arms = Arms.of(_disjoint_members(biobank, cohorts))
    annotations = biobank.table("variant_annotations").filter(
        F.col("consequence").isin(*consequences)
    )
    return variance_test(biobank.calls(), arms, annotations, max_frequency)


def approx_gene_carriers(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Estimate carrier counts by gene and variant class to assess study feasibility."""
    biobank = Biobank(spark, data_dir, genotypes)
    return estimate_carriers(biobank.calls(), biobank.table("variant_annotations"))


def observed_genotype_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Compare frequency-only estimates with observed-genotype estimates to find discrepancies."""
    biobank = Biobank(spark, data_dir, genotypes)
    return compare_fits(biobank.calls(), Arms.of(_disjoint_members(biobank, cohorts)))


def rare_variant_exact_test(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = GOUT,
    genotypes: str = GENOTYPE_TABLE,
    max_carrier_percent: float = 1,
) -> DataFrame:
    """Run an exact test on rare-variant carrier counts, where asymptotic tests are unreliable."""
    biobank = Biobank(spark, data_dir, genotypes)
    arms = Arms.of(_disjoint_members(biobank, cohorts))
    partial_counts = partial_genotype_counts(biobank.calls(), arms.members)
    carrier_counts = partial_counts.groupBy("variant_id").agg(
        F.expr("sum(IF(is_case, n_het + n_hom, 0)) AS case_carriers"),
        F.expr("sum(IF(is_control, n_het + n_hom, 0)) AS control_carriers"),
    )
    is_rare = f"100 * (case_carriers + control_carriers) <= {max_carrier_percent} * {arms.n_total}L"
    return carrier_test(carrier_counts.filter(is_rare), arms.n_cases, arms.n_controls)


def permutation_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MIGRAINE,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = COMMON_MAF,
    draws: int = 999,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate per-marker and study-wide p-values for common markers by permuting case labels."""
    biobank = Biobank(spark, data_dir, genotypes)
    matrix = GenotypeMatrix.build(
        biobank.calls(),
        biobank.table("marker_panel"),
        _disjoint_members(biobank, cohorts).drop("is_control"),
    )
    return permutation_test(
        matrix.materialized().with_common_markers(min_maf), draws, seed
    )


def covariate_adjusted_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = COMMON_MAF,
) -> DataFrame:
    """Refit common autosomal markers with sex, birth year and ancestry as covariates."""
    biobank = Biobank(spark, data_dir, genotypes)
    members = materialize(_disjoint_members(biobank, cohorts, *COVARIATES))
    return fit_adjusted_models(
        biobank.calls(), _autosomal_markers(biobank), members, min_maf
    )


def mixed_model_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = 0,
    background_maf: float = 0.01,
    exact_from_z: float | None = 4.0,
) -> DataFrame:
    """Test each variant, retaining related samples and adjusting for polygenic background.

    The background model is fitted on autosomal panel markers with MAF >= ``background_maf``. Exact
    variance is computed for variants with ``|z| >= exact_from_z``; pass 0 to compute it for all.
    ``log10p`` stays calibrated for rare variants and unbalanced arms, but ``beta / se`` does not.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    calls = biobank.calls()
    members = _disjoint_members(biobank, cohorts, *COVARIATES)
    matrix = GenotypeMatrix.build(
        calls, _autosomal_markers(biobank), members
    ).materialized()
    background = fit_background_model(matrix.with_common_markers(background_maf))
    log.info("the panel explains %.1f%% of the variance", 100 * background.heritability)
    return scan_against_background(calls, background, min_maf, exact_from_z)


def _build_pedigrees(
    biobank: Biobank, arms: Arms, rule: relatives.RelatednessRule
) -> Pedigrees:
    markers = biobank.table("marker_panel")
    carriers = materialize(
        relatives.rare_variant_carriers(biobank.calls(), markers, rule)
    )
    pairs = relatives.with_shared_fraction(
        relatives.find_related_pairs(carriers, rule), carriers
    )
    return Pedigrees.of(
        arms, pairs.selectExpr("sample_a", "sample_b", "sharing AS kinship")
    )


def _empty_scores(calls: DataFrame, *extra_cols: str) -> DataFrame:
    null_exprs = (
        f"double(NULL) AS {name}"
        for name in ("tau", "beta", "se", "log10p", *extra_cols)
    )
    return calls.limit(0).selectExpr("a_id AS variant_id", *null_exprs)


def kinship_logistic_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = GOUT,
    genotypes: str = GENOTYPE_TABLE,
    rule: relatives.RelatednessRule = relatives.RelatednessRule(),
    min_maf: float = DEFAULT_MIN_MAF,
    max_tau: float = MAX_TAU,
) -> DataFrame:
    """Test each variant with a kinship-based logistic mixed model, retaining related samples.

    Kinship is the fraction of rare variants that two relatives share, and ``tau`` is its variance
    component on the log-odds scale. Returns an empty DataFrame if either arm is empty.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    calls = biobank.calls()
    arms = Arms.of(materialize(_disjoint_members(biobank, cohorts)))
    if not (arms.n_cases and arms.n_controls):
        return _empty_scores(calls)
    return score_variants(
        calls, fit_null_model(_build_pedigrees(biobank, arms, rule), max_tau), min_maf
    )


def kinship_adjusted_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = GOUT,
    genotypes: str = GENOTYPE_TABLE,
    rule: relatives.RelatednessRule = relatives.RelatednessRule(),
    min_maf: float = 0,
    max_tau: float = MAX_TAU,
) -> DataFrame:
    """Test each variant for a rare disease, adjusting for kinship, sex, birth year and ancestry.

    Extends ``kinship_logistic_scan`` with covariates, retaining samples with missing values.
    ``log10p`` uses a saddlepoint approximation that stays calibrated for rare variants and few
    cases, where ``normal_log10p`` is inflated. Returns an empty DataFrame if either arm is empty.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    members = with_covariate_array(
        materialize(_disjoint_members(biobank, cohorts, *COVARIATES))
    )
    calls, arms = biobank.calls(), Arms.of(members)
    if not (arms.n_cases and arms.n_controls):
        return _empty_scores(calls, "normal_log10p")
    model = fit_null_model(_build_pedigrees(biobank, arms, rule), max_tau)
    return score_variants(calls, model, min_maf, saddlepoint=True)


def conditional_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    max_gap: int = 500_000,
) -> DataFrame:
    """Test each locus's panel markers conditional on its lead variant to find independent signals."""
    biobank = Biobank(spark, data_dir, genotypes)
    markers = biobank.table("marker_panel")
    members = _disjoint_members(biobank, cohorts)
    return condition_on_lead_markers(
        PackedPanel.build(biobank.calls(), markers, members), max_gap
    )


def epistasis_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = COMMON_MAF,
) -> DataFrame:
    """Test every pair of common autosomal markers for an interaction effect."""
    biobank = Biobank(spark, data_dir, genotypes)
    markers = _autosomal_markers(biobank)
    members = _disjoint_members(biobank, cohorts)
    return fit_pairwise_interactions(
        PackedPanel.build(biobank.calls(), markers, members).common(min_maf)
    )
