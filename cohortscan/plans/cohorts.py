"""Jobs that build, validate and extract cohorts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators.association import ScanOptions, associate
from cohortscan.operators.cohorts import (
    Arms,
    CohortPair,
    arm_members,
    audit_pairs,
    cohort_digests,
    get_common_origin,
    match_controls,
    get_cohort_members,
    select_cohort,
    subsample_members,
)
from cohortscan.operators.frequencies import (
    cohort_frequencies,
    select_dosages,
    deduplicate_calls,
    frequencies_from_stored_counts,
    filter_to_samples,
    sum_alleles,
)
from cohortscan.operators.joins import lookup_join, summary_join
from cohortscan.operators.ranking import DEFAULT_SEED
from cohortscan.plans.defaults import MIGRAINE, MYOPIA
from cohortscan.plans.warehouse import refresh_call_checksums
from cohortscan.sources.files import Files
from cohortscan.sources.outputs import (
    read_partitioned,
    write_cohorts,
    write_partitioned,
    write_table,
)
from cohortscan.sources.results_csv import RESULT_COLUMNS
from cohortscan.sources.scratch import materialize, resolve_output_folder
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank

SMOKING_COHORTS = {
    "ever_smokers": "lower(trim(smoking)) IN ('former', 'current')",
    "never_smokers": "lower(trim(smoking)) = 'never'",
}


def cohort_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    conditions: Mapping[str, str] = SMOKING_COHORTS,
    id_column: str = "sample_id",
    out_dir: str | None = None,
) -> DataFrame:
    """Select cohorts of consenting participants by SQL conditions, and save their ids as CSV.

    ``conditions`` maps each new cohort's id to its condition. Returns the saved memberships with
    each cohort's size.
    """
    consenting = (
        Biobank(spark, data_dir).table("participants").filter("withdrawn_at IS NULL")
    )
    cohorts = (
        select_cohort(consenting, condition, id_column).withColumn(
            "cohort_id", F.lit(cohort_id)
        )
        for cohort_id, condition in conditions.items()
    )
    folder = resolve_output_folder(spark, out_dir, "cohorts")
    memberships = write_cohorts(reduce(DataFrame.union, cohorts), f"{folder}/cohorts")
    sizes = memberships.groupBy("cohort_id").agg(F.expr("count(*) AS cohort_size"))
    return summary_join(memberships, sizes, "cohort_id")


def cohort_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort pair's sizes and overlap, and whether a study can compare the two."""
    biobank = Biobank(spark, data_dir)
    return audit_pairs(biobank.table("cohorts"), biobank.table("cohort_members"))


def cohort_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = MIGRAINE.cases,
    genotypes: str = GENOTYPE_TABLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a cohort's calls that have a variant id, with dosages, for sharing or analysis."""
    biobank = Biobank(spark, data_dir, genotypes)
    members = get_cohort_members(biobank.table("cohort_members"), cohort)
    member_calls = filter_to_samples(select_dosages(biobank.calls(), "run_id"), members)
    return write_table(
        member_calls, f"{resolve_output_folder(spark, out_dir, 'extract')}/calls"
    )


def _count_input_fingerprints(biobank: Biobank, folder: str) -> DataFrame:
    """Fingerprint the inputs to each cohort's allele counts, reading only changed source files."""
    call_totals = refresh_call_checksums(
        biobank, f"{folder}/sources", {}
    ).totals().first() or (0, 0)
    return cohort_digests(biobank.table("cohort_members")).select(
        "*",
        F.lit(biobank.genotype_table).alias("genotypes"),
        F.expr(f"{call_totals[0]}L AS n_calls"),
        F.expr(f"'{call_totals[1]}' AS checksum"),
    )


def cohort_allele_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Store allele counts by cohort, so that any two can be compared without reading genotypes."""
    biobank = Biobank(spark, data_dir, genotypes)
    memberships = biobank.table("cohort_members")
    folder = resolve_output_folder(spark, out_dir, "counts")
    fingerprints = materialize(_count_input_fingerprints(biobank, folder))
    counts = cohort_frequencies(biobank.calls(), memberships)
    stored_counts = write_partitioned(counts, f"{folder}/counts", "cohort_id")
    fingerprints.write.parquet(f"{folder}/inputs")
    return stored_counts


def study_from_stored_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(),
    allow_archived: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare two cohorts from the stored allele counts in ``out_dir``, without reading genotypes.

    Missing counts are computed and stored first. Later studies read only their two cohorts'
    partitions. Raises ``ValueError`` if any call or either cohort's membership has changed since
    the counts were stored. With ``allow_archived``, a table that has fewer calls than were counted
    is also accepted.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "counts")
    get_common_origin(biobank.table("cohorts"), cohorts)
    Arms.of(arm_members(biobank.table("cohort_members"), cohorts)).require_both()
    if Files(spark).exists(f"{folder}/inputs/_SUCCESS"):
        current_inputs = _count_input_fingerprints(biobank, folder).filter(
            F.col("cohort_id").isin(*cohorts)
        )
        stored_inputs = (
            spark.read.schema(current_inputs.schema)
            .parquet(f"{folder}/inputs")
            .alias("counted")
        )
        valid_cohorts = (
            current_inputs.alias("now")
            .join(stored_inputs, ["cohort_id", "digest", "genotypes"])
            .filter(
                f"now.checksum = counted.checksum OR {allow_archived} AND now.n_calls < counted.n_calls"
            )
        )
        if valid_cohorts.count() < len(set(cohorts)):
            raise ValueError(
                f"the counts in {folder} are out of date; store them in a new folder"
            )
        counts = read_partitioned(spark, f"{folder}/counts", "cohort_id")
    else:
        counts = cohort_allele_counts(
            spark, data_dir, genotypes=genotypes, out_dir=folder
        )
    return associate(
        frequencies_from_stored_counts(counts, cohorts), options
    ).selectExpr(*RESULT_COLUMNS)


def matched_controls(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MIGRAINE,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Match cases one to one with controls of the same sex, birth decade and ancestry.

    Saves the cohorts 'matched_cases' and 'matched_controls'. 'unmatched_cases' lists the remaining
    cases, which have no available control, are missing an attribute or belong to both arms.
    """
    biobank = Biobank(spark, data_dir)
    memberships = biobank.table("cohort_members")
    covariates = biobank.table("participants").selectExpr(
        "sample_id",
        "sex",
        "birth_year - pmod(birth_year, 10) AS birth_decade",
        "ancestry",
    )
    members = arm_members(memberships, cohorts, disjoint=True).join(
        covariates.dropna(), "sample_id"
    )
    pairs = materialize(match_controls(members, covariates.columns[1:], seed).dropna())

    unpivot_expr = "stack(2, 'matched_cases', case_id, 'matched_controls', control_id)"
    matched = pairs.selectExpr(f"{unpivot_expr} AS (cohort_id, sample_id)")
    unmatched = get_cohort_members(memberships, cohorts[0]).join(
        matched, "sample_id", "left_anti"
    )
    output_cohorts = matched.union(
        unmatched.selectExpr("'unmatched_cases'", "sample_id")
    )
    write_cohorts(
        output_cohorts, f"{resolve_output_folder(spark, out_dir, 'matched')}/cohorts"
    )
    return pairs


def subsampled_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    one_in: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate panel frequencies from a reproducible subsample of each arm (10% by default)."""
    biobank = Biobank(spark, data_dir, genotypes)
    members = arm_members(biobank.table("cohort_members"), cohorts)
    sampled_arms = Arms.of(subsample_members(members, one_in, seed))
    markers = biobank.table("marker_panel").selectExpr("a_id AS variant_id")
    labelled = sampled_arms.label(select_dosages(biobank.calls()))
    counts = sum_alleles(
        deduplicate_calls(lookup_join(labelled, markers, "variant_id", "left_semi"))
    )
    return markers.join(counts, "variant_id", "left").selectExpr(
        "variant_id",
        f"{sampled_arms.n_cases}L AS n_drawn_cases",
        "try_divide(coalesce(alleles_cases, 0), 2 * n_drawn_cases) AS freq_cases",
        f"{sampled_arms.n_controls}L AS n_drawn_controls",
        "try_divide(coalesce(alleles_controls, 0), 2 * n_drawn_controls) AS freq_controls",
    )
