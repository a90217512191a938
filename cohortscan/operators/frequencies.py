"""Aggregate genotype calls into allele counts and frequency tables, the costly step of every study.

Calls are sparse: a sample without a row for a variant has no ALT copy of it. Counting takes one
scan of the calls. With map-side partial aggregation only per-variant totals are shuffled, so
neither common variants nor repeatedly sequenced samples cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.calls import dosage
from cohortscan.functions.loci import is_on_sex_chromosome
from cohortscan.operators.cohorts import (
    Arms,
    CohortPair,
    cohort_sizes,
    distinct_memberships,
)
from cohortscan.operators.genotypes import partial_genotype_counts
from cohortscan.operators.joins import lookup_join, memory_size, summary_join
from cohortscan.sources.scratch import materialize

FREQUENCY_COLUMNS = (
    "variant_id",
    "freq_cases",
    "n_cases",
    "freq_controls",
    "n_controls",
)

CARRIER_FILTERS = {
    "both": "alleles_cases > 0 AND alleles_controls > 0",
    "either": "alleles_cases > 0 OR alleles_controls > 0",
    "one": "(alleles_cases > 0) != (alleles_controls > 0)",
}


def filter_identified_calls(calls: DataFrame) -> DataFrame:
    """Return the calls with a non-null variant ID."""
    return calls.filter("a_id IS NOT NULL")


def select_dosages(calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``sample_id``, ``variant_id`` and ``dosage`` of identified calls; keep duplicates."""
    return filter_identified_calls(calls).select(
        "sample_id", *extra_cols, F.expr("a_id AS variant_id"), dosage().alias("dosage")
    )


def deduplicate_calls(dosages: DataFrame) -> DataFrame:
    """Deduplicate calls by sample and variant, keeping the highest dosage.

    Any extra columns must depend only on the sample or the variant. This shuffles one row per
    genotype, so use it on small subsets of the calls and the ``genotypes`` module on the full table.
    """
    keys = [name for name in dosages.columns if name != "dosage"]
    return dosages.groupBy(*keys).agg(F.expr("max(dosage) AS dosage"))


def filter_to_samples(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """Filter calls to the given samples. Duplicate rows in ``samples`` don't duplicate calls."""
    return lookup_join(calls, samples.select("sample_id"), "sample_id", "left_semi")


def sum_alleles(labelled: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum arm-labelled dosages into ``alleles_cases`` and ``alleles_controls`` per variant."""
    return labelled.groupBy(*group_cols, "variant_id").agg(
        F.expr("sum(IF(is_case, dosage, 0)) AS alleles_cases"),
        F.expr("sum(IF(is_control, dosage, 0)) AS alleles_controls"),
    )


def count_alleles(calls: DataFrame, arms: Arms) -> DataFrame:
    """Count each arm's ALT alleles per variant, including duplicate calls."""
    return sum_alleles(arms.label(select_dosages(calls)))


def to_frequencies(
    counts: DataFrame, arms: Arms | None = None, carried_in: str = "both"
) -> DataFrame:
    """Convert allele counts to a frequency table, keeping any extra columns at the front.

    Without ``arms``, ``counts`` must include ``n_cases`` and ``n_controls``. Samples are treated as
    diploid on every chromosome. Frequencies are neither folded nor clipped, so duplicate calls
    can push them above 1. ``carried_in`` keeps variants seen in 'both', 'either' or just 'one' arm.
    """
    if carried_in not in CARRIER_FILTERS:
        raise ValueError(
            f"carried_in must be one of {tuple(CARRIER_FILTERS)}, not {carried_in!r}"
        )
    n_cases, n_controls = "n_cases", "n_controls"
    if arms is not None:
        n_cases = f"{arms.n_cases}L"
        n_controls = f"{arms.n_controls}L"
    reserved_cols = (*FREQUENCY_COLUMNS, "alleles_cases", "alleles_controls")
    filtered = counts.filter(
        f"({CARRIER_FILTERS[carried_in]}) AND {n_cases} > 0 AND {n_controls} > 0"
    )
    return filtered.selectExpr(
        *(name for name in counts.columns if name not in reserved_cols),
        "variant_id",
        f"try_divide(alleles_cases, 2 * {n_cases}) AS freq_cases",
        f"{n_cases} AS n_cases",
        f"try_divide(alleles_controls, 2 * {n_controls}) AS freq_controls",
        f"{n_controls} AS n_controls",
    )


def frequency_table(
    calls: DataFrame, arms: Arms, carried_in: str = "both"
) -> DataFrame:
    """Compute each variant's ALT frequency and the sample size for cases and controls."""
    return to_frequencies(count_alleles(calls, arms), arms, carried_in)


def count_by_cohort(calls: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute ``allele_count`` per cohort and variant, for any number of cohorts in one scan."""
    labelled = lookup_join(
        select_dosages(calls), distinct_memberships(memberships), "sample_id"
    )
    return labelled.groupBy("cohort_id", "variant_id").agg(
        F.expr("sum(dosage) AS allele_count")
    )


def cohort_frequencies(calls: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute allele count, distinct carriers, cohort size and frequency per cohort and variant.

    Calls are pre-aggregated by their sample's combination of cohorts before fanning out to each
    cohort, so the large shuffle doesn't grow with the number of cohorts.
    """
    sample_cohorts = materialize(
        distinct_memberships(memberships)
        .groupBy("sample_id")
        .agg(F.expr("sort_array(collect_list(cohort_id)) AS cohorts"))
        .selectExpr("*", "xxhash64(cohorts) AS combination")
    )
    partial_counts = partial_genotype_counts(
        calls, sample_cohorts.drop("cohorts"), [F.expr("sum(dosage) AS alleles")]
    )
    cohort_lookup = sample_cohorts.selectExpr(
        "combination", "explode(cohorts) AS cohort_id"
    ).distinct()
    counts = (
        lookup_join(partial_counts, cohort_lookup, "combination")
        .groupBy("cohort_id", "variant_id")
        .agg(
            F.expr("sum(alleles) AS allele_count"),
            F.expr("sum(n_het + n_hom) AS n_carriers"),
        )
    )
    with_sizes = summary_join(counts, cohort_sizes(memberships), "cohort_id")
    return with_sizes.selectExpr("*", "allele_count / (2 * cohort_size) AS freq")


def frequencies_from_stored_counts(counts: DataFrame, cohorts: CohortPair) -> DataFrame:
    """Build the frequency table for two cohorts from stored ``cohort_frequencies`` output."""
    cases, controls = (
        counts.filter(F.col("cohort_id") == cohort_id).selectExpr(
            "variant_id", f"freq AS freq_{arm}", f"cohort_size AS n_{arm}"
        )
        for arm, cohort_id in zip(("cases", "controls"), cohorts)
    )
    return cases.join(controls, "variant_id")


def ploidy_aware_frequencies(calls: DataFrame, members: DataFrame) -> DataFrame:
    """Compute X and Y allele frequencies using each member's actual ploidy.

    ``members`` must include ``sex``. Females have two X and no Y, males one of each; other values
    are excluded. Each dosage is capped at the member's ploidy.
    """
    ploidies = members.filter("sex IN ('F', 'M')").selectExpr(
        "sample_id",
        "is_case",
        "is_control",
        "IF(sex = 'F', 2, 1) AS x",
        "int(sex = 'M') AS y",
    )
    arm_flags = {"cases": "is_case", "controls": "is_control"}
    totals = ploidies.agg(
        memory_size(ploidies).alias("size"),
        *(
            F.expr(f"coalesce(sum(IF({flag}, {chrom}, 0)), 0) AS {chrom}_{arm}")
            for arm, flag in arm_flags.items()
            for chrom in "xy"
        ),
    ).first()

    is_on_x = "startswith(variant_id, 'X_')"
    sex_chrom_calls = select_dosages(calls).filter(is_on_sex_chromosome())
    genotypes = deduplicate_calls(
        lookup_join(sex_chrom_calls, ploidies, "sample_id", size=totals["size"])
    )
    capped = genotypes.withColumn(
        "dosage", F.expr(f"least(dosage, IF({is_on_x}, x, y))")
    )
    columns = ["variant_id"]
    for arm in arm_flags:
        copies = f"IF({is_on_x}, {totals[f'x_{arm}']}L, {totals[f'y_{arm}']}L)"
        columns += [
            f"alleles_{arm}",
            f"{copies} AS copies_{arm}",
            f"try_divide(alleles_{arm}, {copies}) AS freq_{arm}",
        ]
    return sum_alleles(capped.filter("dosage > 0")).selectExpr(*columns)
