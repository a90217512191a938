"""Individual stages of the study and report pipelines, each runnable as a standalone job.

They expose the input and output of every step, which helps when tracing how a result was derived.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators import association, frequencies, plots, results
from cohortscan.operators import cohorts as cohort_tools
from cohortscan.operators.association import DEFAULT_MIN_MAF, ScanOptions
from cohortscan.operators.cohorts import CohortPair
from cohortscan.operators.frequencies import FREQUENCY_COLUMNS
from cohortscan.operators.ranking import with_rank
from cohortscan.operators.summaries import distinct_summaries, with_recovered_controls
from cohortscan.plans.cohorts import SMOKING_COHORTS
from cohortscan.plans.defaults import MYOPIA
from cohortscan.plans.studies import Study
from cohortscan.sources import results_csv
from cohortscan.sources.results_csv import RESULT_COLUMNS
from cohortscan.sources.scratch import resolve_output_folder
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank

_LINE = ("file_name", "line_id")


def genotype_scan(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Read the three genotype table columns required by a study."""
    return Biobank(spark, data_dir, genotypes).genotypes()


def identified_calls(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Filter to calls with a non-null variant ID."""
    return frequencies.filter_identified_calls(
        genotype_scan(spark, data_dir, genotypes=genotypes)
    )


def call_dosages(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Compute the ALT allele dosage of each call that has a variant ID."""
    return frequencies.select_dosages(
        genotype_scan(spark, data_dir, genotypes=genotypes)
    )


def cohort_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    condition: str = SMOKING_COHORTS["ever_smokers"],
    id_column: str = "sample_id",
) -> DataFrame:
    """Return the IDs of consenting participants who match a SQL condition."""
    consenting = (
        Biobank(spark, data_dir).table("participants").filter("withdrawn_at IS NULL")
    )
    return cohort_tools.select_cohort(consenting, condition, id_column)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and alleles per cohort, the denominators for frequency calculations."""
    biobank = Biobank(spark, data_dir)
    sizes = cohort_tools.cohort_sizes(biobank.table("cohort_members"))
    all_cohorts = sizes.join(
        biobank.table("cohorts").select("cohort_id"), "cohort_id", "full"
    )
    return all_cohorts.fillna(0).selectExpr("*", "2 * cohort_size AS n_alleles")


def cohort_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Validate that two cohorts are comparable and return their sizes and overlap in one row."""
    study = Study.open(Biobank(spark, data_dir, genotypes), cohorts)
    return study.arms.members.agg(
        F.lit(study.title).alias("title"),
        F.expr("count_if(is_case) AS n_cases"),
        F.expr("count_if(is_control) AS n_controls"),
        F.expr("count_if(is_case AND is_control) AS n_overlap"),
    )


def allele_counts(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Aggregate ALT allele counts by cohort and variant."""
    biobank = Biobank(spark, data_dir, genotypes)
    return frequencies.count_by_cohort(
        biobank.genotypes(), biobank.table("cohort_members")
    )


def paired_allele_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Return case and control allele counts for variants with carriers in both arms."""
    study = Study.open(Biobank(spark, data_dir, genotypes), cohorts)
    return frequencies.count_alleles(study.calls, study.arms).filter(
        frequencies.CARRIER_FILTERS["both"]
    )


def pooled_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Add the ALT frequency pooled across both arms to a study's frequency table."""
    study = Study.open(Biobank(spark, data_dir, genotypes), cohorts)
    return association.with_pooled_frequency(study.frequencies())


def control_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the control frequency for each summary that reports a pooled frequency."""
    pooled = (
        Biobank(spark, data_dir)
        .table("freq_summaries")
        .filter("freq_pooled IS NOT NULL")
    )
    recovered = with_recovered_controls(distinct_summaries(pooled, "freq_pooled"))
    return recovered.select("summary_id", "variant_id", "freq_controls")


def maf_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = DEFAULT_MIN_MAF,
) -> DataFrame:
    """Return the minor allele frequency (MAF) filter status of each variant in a study."""
    study = Study.open(Biobank(spark, data_dir, genotypes), cohorts)
    flagged = association.with_filter_status(study.frequencies(), min_maf)
    return flagged.select("variant_id", "pooled_freq", "status")


def effect_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = DEFAULT_MIN_MAF,
) -> DataFrame:
    """Estimate per-variant effects, with the intercept and a status explaining any missing fit."""
    study = Study.open(Biobank(spark, data_dir, genotypes), cohorts)
    flagged = association.with_filter_status(study.frequencies(), min_maf)
    fits = association.fit_maximum_likelihood(flagged)
    return fits.select(*FREQUENCY_COLUMNS, "status", "alpha", "beta", "se")


def result_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(),
) -> DataFrame:
    """Compute a study's eight result columns without writing any files."""
    return Study.open(Biobank(spark, data_dir, genotypes), cohorts).results(options)


def results_as_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a study's results as unmerged, headerless CSV part files and read them back."""
    parts_dir = f"{resolve_output_folder(spark, out_dir, 'study')}/results.parts"
    study_results = result_columns(
        spark, data_dir, cohorts=cohorts, genotypes=genotypes
    )
    results_csv.write_parts(study_results, parts_dir)
    return results_csv.read_csv(spark, parts_dir, header=False).drop("file_name")


def results_as_file(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a study's results as a single CSV file with a header and read it back."""
    folder = resolve_output_folder(spark, out_dir, "study")
    study_results = result_columns(
        spark, data_dir, genotypes=genotypes, cohorts=cohorts
    )
    path = results_csv.write_csv(study_results, folder, "results")
    return results_csv.read_csv(spark, path).drop("file_name")


def result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse result file lines into typed records, converting NaN to null."""
    lines = Biobank(spark, data_dir).table("result_lines")
    return results.records(lines).selectExpr(*_LINE, *RESULT_COLUMNS)


def tested_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to records with a non-null ``log10p``."""
    return results.filter_tested(result_records(spark, data_dir))


def significant_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to records above the significance threshold used for plotting."""
    return results.filter_signals(result_records(spark, data_dir))


def autosomal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tested records on chromosomes 1 to 22 with their genomic positions."""
    autosomal = plots.filter_autosomes(tested_variants(spark, data_dir))
    return autosomal.select(*_LINE, "variant_id", "chrom", "bp", "log10p")


def genome_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tested autosomal records by genomic position within each file."""
    sort_keys = [*plots.GENOME_ORDER, "line_id"]
    ranked = with_rank(autosomal_results(spark, data_dir), sort_keys, results.STUDY_KEY)
    return ranked.withColumnRenamed("rank", "genome_rank").drop("n_ranked")
