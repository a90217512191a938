"""Jobs that process allele frequency summaries reported by partner sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.significance import with_log10p
from cohortscan.operators.association import (
    DEFAULT_MIN_MAF,
    HAS_VALID_FREQUENCIES,
    WALD_STATISTIC,
    ScanOptions,
    associate,
    fit_converged_legacy_firth,
    fit_maximum_likelihood,
    with_filter_status,
    with_allelic_test,
)
from cohortscan.operators.summaries import (
    REPORTED_FREQUENCIES,
    combine_effects,
    standardize_summaries,
    distinct_summaries,
    harmonize,
    latest_revisions,
    project_discoveries,
    with_recovered_controls,
)
from cohortscan.sources import results_csv
from cohortscan.sources.outputs import decode_file_name, encode_file_name
from cohortscan.sources.results_csv import RESULT_COLUMNS, STATISTICS
from cohortscan.sources.scratch import resolve_output_folder
from cohortscan.sources.tables import Biobank

# (case multiplier, control multiplier) pairs for sample size projections.
GROWTH_SCENARIOS = ((1, 1), (1, 4), (2, 2), (10, 10))

_ROW = ("summary_id", "variant_id")


def _reported(spark: SparkSession, data_dir: str) -> DataFrame:
    return Biobank(spark, data_dir).table("freq_summaries")


def _scan_summaries(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return associate(
        distinct_summaries(_reported(spark, data_dir)), ScanOptions(**options)
    )


def wald_scan(
    spark: SparkSession, data_dir: str, *, min_maf: float = DEFAULT_MIN_MAF
) -> DataFrame:
    """Estimate each summary's effect and run a Wald test, recording failures in ``status``."""
    results = _scan_summaries(spark, data_dir, min_maf=min_maf)
    return results.selectExpr(*_ROW, "status", "pooled_freq", *STATISTICS)


def lrt_scan(
    spark: SparkSession, data_dir: str, *, min_maf: float = DEFAULT_MIN_MAF
) -> DataFrame:
    """Run a likelihood-ratio test against the intercept-only model for each summary."""
    results = _scan_summaries(spark, data_dir, min_maf=min_maf, test="lrt")
    return results.selectExpr(*_ROW, "beta", "se", "lrt_stat", "log10p")


def lrt_scan_compat(
    spark: SparkSession, data_dir: str, *, min_maf: float = DEFAULT_MIN_MAF
) -> DataFrame:
    """Run the legacy likelihood-ratio test on each summary for comparison with earlier runs."""
    results = _scan_summaries(spark, data_dir, min_maf=min_maf, test="lrt", compat=True)
    return results.selectExpr(*_ROW, "beta", "se", "lrt_stat", "log10p")


def firth_scan(
    spark: SparkSession, data_dir: str, *, min_maf: float = DEFAULT_MIN_MAF
) -> DataFrame:
    """Fit each summary with Firth's penalty and run both Wald and likelihood-ratio tests."""
    results = _scan_summaries(spark, data_dir, min_maf=min_maf, firth=True, test="lrt")
    return with_log10p(results, WALD_STATISTIC, "log10p_wald").selectExpr(
        *_ROW, "beta", "se", "log10p_wald", "log10p AS log10p_lrt"
    )


def firth_scan_compat(
    spark: SparkSession, data_dir: str, *, min_maf: float = 0.05
) -> DataFrame:
    """Fit common variants with the legacy Firth penalty for comparison with earlier runs."""
    flagged = with_filter_status(
        distinct_summaries(_reported(spark, data_dir)), min_maf
    )
    results = with_log10p(fit_converged_legacy_firth(flagged), WALD_STATISTIC)
    return results.selectExpr(*_ROW, *STATISTICS)


def standardized_effects(
    spark: SparkSession, data_dir: str, *, min_maf: float = DEFAULT_MIN_MAF
) -> DataFrame:
    """Return effects per genotype standard deviation so rare and common variants are comparable."""
    results = _scan_summaries(spark, data_dir, min_maf=min_maf, standardized=True)
    return results.selectExpr(*_ROW, "beta AS std_beta", "se AS std_se", "log10p")


def pooled_summary_scan(
    spark: SparkSession, data_dir: str, *, options: ScanOptions = ScanOptions()
) -> DataFrame:
    """Derive missing control frequencies from pooled frequencies and test those summaries."""
    pooled = _reported(spark, data_dir).filter(
        "freq_controls IS NULL AND freq_pooled IS NOT NULL"
    )
    recovered = with_recovered_controls(distinct_summaries(pooled, "freq_pooled"))
    return associate(recovered, options).selectExpr(*_ROW, "freq_controls", *STATISTICS)


def significance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the allelic chi-square test on each summary, staying accurate when p underflows."""
    results = with_allelic_test(distinct_summaries(_reported(spark, data_dir)))
    return results.selectExpr(*_ROW, "chi2", "log10p", "log10p_uncapped")


def allele_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize variant IDs and align effect alleles across the sites' latest summaries."""
    latest = latest_revisions(_reported(spark, data_dir), REPORTED_FREQUENCIES)
    return harmonize(latest).select(
        "summary_id", "status", "harmonized_id", *REPORTED_FREQUENCIES
    )


def meta_analysis(
    spark: SparkSession, data_dir: str, *, min_maf: float = DEFAULT_MIN_MAF
) -> DataFrame:
    """Fit each site's latest summaries and combine the effects, with heterogeneity statistics."""
    fits = fit_maximum_likelihood(
        with_filter_status(latest_revisions(_reported(spark, data_dir)), min_maf)
    )
    return combine_effects(fits, ["trait", "variant_id"])


def harmonized_meta_analysis(
    spark: SparkSession, data_dir: str, *, min_maf: float = DEFAULT_MIN_MAF
) -> DataFrame:
    """Run a meta-analysis after harmonizing variants and deriving missing control frequencies."""
    fits = fit_maximum_likelihood(
        with_filter_status(standardize_summaries(_reported(spark, data_dir)), min_maf)
    )
    return combine_effects(fits, ["trait", "variant_id"])


def sample_size_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Sequence[tuple[int, int]] = GROWTH_SCENARIOS,
) -> DataFrame:
    """Project significant variant counts per site at larger sample sizes and fixed frequencies."""
    latest = latest_revisions(_reported(spark, data_dir))
    return project_discoveries(latest, scenarios, ["trait", "site"])


def results_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    options: ScanOptions = ScanOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Export each site's results to ``scan-<trait>-<site>.csv`` and read the files back."""
    results = associate(
        latest_revisions(_reported(spark, data_dir)).filter(HAS_VALID_FREQUENCIES),
        options,
    )
    file_stem = F.concat_ws(
        "-", F.lit("scan"), encode_file_name("trait"), encode_file_name("site")
    )
    paths = results_csv.write_csv_set(
        results, resolve_output_folder(spark, out_dir, "export"), file_stem
    )

    name_parts = (
        "split(left(file_name, length(file_name) - length('.csv')), '-') AS name_parts"
    )
    exported = results_csv.read_csv(spark, paths).selectExpr("*", name_parts)
    return exported.select(
        decode_file_name("name_parts[1]").alias("trait"),
        decode_file_name("name_parts[2]").alias("site"),
        *RESULT_COLUMNS,
    )
