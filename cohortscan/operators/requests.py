"""Validation and batch execution of study requests, using a single scan of the genotypes."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.logistic import with_lrt_statistic
from cohortscan.functions.significance import with_log10p
from cohortscan.operators.association import (
    DEFAULT_MIN_MAF,
    TESTS,
    WALD_STATISTIC,
    fit_firth,
    fit_maximum_likelihood,
    with_filter_status,
)
from cohortscan.operators.cohorts import cohort_sizes, same_databases_sql
from cohortscan.operators.frequencies import count_by_cohort, to_frequencies
from cohortscan.operators.joins import lookup_join
from cohortscan.sources.scratch import materialize
from cohortscan.sources.tables import GENOTYPE_TABLE

DEFAULT_OUT_NAME = "association_results"


def validate_requests(
    requests: DataFrame,
    catalogue: DataFrame,
    memberships: DataFrame,
    other_tables: Collection[str] = (),
) -> DataFrame:
    """Apply default options to each request and add its case and control counts and ``verdict``.

    The verdict is 'ok' or the first validation failure. A request may reference the default
    genotype table or one of ``other_tables``. No genotypes are read.
    """
    defaults = {
        "geno_tb": GENOTYPE_TABLE,
        "min_maf": DEFAULT_MIN_MAF,
        "firth": False,
        "test": "wald",
        "out_name": DEFAULT_OUT_NAME,
    }
    enriched = requests.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    ).withColumn("table_known", F.col("geno_tb").isin(GENOTYPE_TABLE, *other_tables))
    sizes = cohort_sizes(memberships)
    sources = catalogue.selectExpr("cohort_id", "true", "source_dbs")
    for arm in ("case", "control"):
        join_key = f"{arm}_cohort"
        enriched = enriched.join(sizes.toDF(join_key, f"n_{arm}s"), join_key, "left")
        enriched = enriched.join(
            sources.toDF(join_key, f"{arm}_known", f"{arm}_dbs"), join_key, "left"
        )
    verdict = f"""CASE WHEN test NOT IN {TESTS} THEN 'bad_test'
                       WHEN min_maf NOT BETWEEN 0 AND 0.5D THEN 'bad_min_maf'
                       WHEN NOT table_known THEN 'unknown_table'
                       WHEN case_known IS NULL OR control_known IS NULL THEN 'unknown_cohort'
                       WHEN NOT {same_databases_sql('case_dbs', 'control_dbs')}
                            THEN 'different_databases'
                       WHEN n_cases = 0 OR n_controls = 0 THEN 'empty_cohort'
                       ELSE 'ok' END"""
    return enriched.fillna(0, ["n_cases", "n_controls"]).selectExpr(
        *requests.columns, "n_cases", "n_controls", f"{verdict} AS verdict"
    )


def request_frequencies(
    calls: DataFrame,
    memberships: DataFrame,
    valid_requests: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute allele frequencies per request, passing through its options and ``carry`` columns.

    Each cohort is counted once across all requests. ``valid_requests`` is scanned several times.
    """
    request_cols = (
        "request_id",
        "min_maf",
        "firth",
        "test",
        "n_cases",
        "n_controls",
        *carry,
    )
    arms = valid_requests.selectExpr(
        *request_cols,
        "stack(2, case_cohort, true, control_cohort, false) AS (cohort_id, is_case)",
    )
    counts = count_by_cohort(
        calls, lookup_join(memberships, arms, "cohort_id", "left_semi")
    )
    arm_counts = (
        lookup_join(counts, arms, "cohort_id")
        .groupBy(*request_cols, "variant_id")
        .agg(
            F.expr("sum(IF(is_case, allele_count, 0)) AS alleles_cases"),
            F.expr("sum(IF(is_case, 0, allele_count)) AS alleles_controls"),
        )
    )
    return to_frequencies(arm_counts)


def run_requested_associations(frequencies: DataFrame) -> DataFrame:
    """Fit and test each row according to its ``min_maf``, ``firth`` and ``test`` columns."""
    flagged = with_filter_status(materialize(frequencies), "min_maf")
    fits = fit_maximum_likelihood(flagged.filter("NOT firth")).unionByName(
        fit_firth(flagged.filter("firth"))
    )
    return with_log10p(
        with_lrt_statistic(fits), f"IF(test = 'lrt', lrt_stat, {WALD_STATISTIC})"
    )
