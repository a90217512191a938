"""Quality control metrics for variants, samples, sequencing runs and recruiting centres.

Rows are either grouped by both sample and variant or pre-aggregated within tasks. This avoids skew
when a single sample or variant accounts for much of the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.calls import dosage, has_low_quality
from cohortscan.functions.loci import is_on_sex_chromosome, is_transition
from cohortscan.functions.significance import with_log10p
from cohortscan.operators.association import DEFAULT_MIN_MAF, maf_filter_sql
from cohortscan.operators.frequencies import select_dosages, deduplicate_calls
from cohortscan.operators.genotypes import (
    assign_sample_indices,
    called_samples,
    pack_genotypes,
    index_called_samples,
    count_packed_genotypes,
    partial_genotype_counts,
    unpack_genotypes,
)
from cohortscan.operators.joins import tiled_cross_join, lookup_join
from cohortscan.operators.ranking import with_rank
from cohortscan.sources.scratch import materialize

OUTLIER_DEVIATIONS = 3
# Sex inference needs at least this many X variants. In males, at most one in five is heterozygous.
MIN_X_VARIANTS = 3
MALE_X_PER_HET = 5


def count_genotypes(
    partial_counts: DataFrame, n_samples: int, *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_ref``, ``n_het``, ``n_hom`` and ``extra_aggs`` per variant over ``n_samples``."""
    counts = partial_counts.groupBy("variant_id").agg(
        F.expr("sum(n_het) AS n_het"), F.expr("sum(n_hom) AS n_hom"), *extra_aggs
    )
    n_ref_sql = f"{n_samples} - n_het - n_hom AS n_ref"
    return counts.selectExpr("variant_id", n_ref_sql, *counts.columns[1:])


def profile_variants(calls: DataFrame) -> DataFrame:
    """Compute per-variant genotype counts, inbreeding coefficient, depth and low-quality rate."""
    call_aggs = [
        F.expr("count(*) AS n_calls"),
        F.expr("sum(read_depth) AS reads"),
        F.expr("count(read_depth) AS n_depths"),
        F.count_if(has_low_quality()).alias("n_low"),
    ]
    sample_indices = assign_sample_indices(calls)
    counts = count_genotypes(
        count_packed_genotypes(pack_genotypes(calls, sample_indices, call_aggs)),
        sample_indices.count(),
        F.expr("sum(n_calls) AS n_calls"),
        F.expr("try_divide(sum(reads), sum(n_depths)) AS mean_depth"),
        F.expr("sum(n_low) / sum(n_calls) AS low_quality_share"),
    )
    n_alleles_sql = "2 * (n_ref + n_het + n_hom)"
    return counts.selectExpr(
        "variant_id",
        "n_ref",
        "n_het",
        "n_hom",
        f"(n_het + 2 * n_hom) / ({n_alleles_sql}) AS alt_freq",
        f"1 - try_divide(n_het, {n_alleles_sql} * alt_freq * (1 - alt_freq)) AS inbreeding",
        "n_calls",
        "mean_depth",
        "low_quality_share",
    )


def _variant_counts(packed_genotypes: DataFrame) -> DataFrame:
    """Compute variant and singleton counts, heterozygosity and Ti/Tv ratio per sample index.

    A variant with one carrier gets a second packed row, flagged as a singleton. Both sides of the
    union reuse one shuffle, so the calls are scanned only once. Rows are repartitioned by ``word``
    before unpacking, so each sample is counted by one task and no shuffle has a row per genotype.
    """
    per_variant = packed_genotypes.groupBy("variant_id").agg(
        *(F.expr(f"max({name}) AS {name}") for name in ("word", "carriers", "homs")),
        F.expr("sum(bit_count(carriers)) = 1 AS is_singleton"),
    )
    combined = packed_genotypes.withColumn(
        "is_transition", is_transition()
    ).unionByName(per_variant.filter("is_singleton"), allowMissingColumns=True)
    repartitioned = combined.withColumn("home", F.col("word")).repartition("home")
    counts = (
        unpack_genotypes(repartitioned)
        .groupBy("home", "seat")
        .agg(
            F.expr("count_if(is_singleton IS NULL) AS n_variants"),
            F.expr("count(is_singleton) AS n_singletons"),
            F.expr("avg(IF(is_singleton, NULL, 2 - dosage)) AS het_share"),
            F.expr(
                "try_divide(count_if(is_transition), count_if(NOT is_transition)) AS titv"
            ),
        )
    )
    return counts.drop("home")


def profile_samples(calls: DataFrame) -> DataFrame:
    """Compute per-sample run, variant and singleton counts, depth, heterozygosity and Ti/Tv ratio.

    ``het_outlier`` flags heterozygosity far from the mean, which can indicate contamination.
    """
    run_aggs = F.expr("count(DISTINCT run_id) AS n_runs"), F.expr(
        "avg(read_depth) AS mean_depth"
    )
    run_stats = materialize(called_samples(calls, *run_aggs))
    sample_indices = index_called_samples(run_stats)
    joined = run_stats.join(sample_indices, "sample_id").join(
        _variant_counts(pack_genotypes(calls, sample_indices)), "seat", "left"
    )
    profiles = materialize(joined.fillna(0, ["n_variants", "n_singletons"]))
    mean, stddev = profiles.selectExpr(
        "avg(het_share)", "stddev_pop(het_share)"
    ).first()
    is_outlier = (
        F.abs(F.col("het_share") - mean) > OUTLIER_DEVIATIONS * (stddev or 0) + 1e-12
    )
    return profiles.select(
        *(
            "sample_id",
            "n_runs",
            "mean_depth",
            "n_variants",
            "n_singletons",
            "het_share",
            "titv",
        ),
        F.coalesce(is_outlier, F.lit(False)).alias("het_outlier"),
    )


def poorly_called_variants(calls: DataFrame, min_percent: int) -> DataFrame:
    """Return the variants for which fewer than ``min_percent`` of calls pass the quality check."""
    counts = calls.groupBy(F.expr("a_id AS variant_id")).agg(
        F.expr("count(*) AS n_calls"), F.count_if(~has_low_quality()).alias("n_good")
    )
    return counts.filter(f"100 * n_good < {min_percent} * n_calls")


def infer_sex(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """Infer each participant's sex from X heterozygosity and compare it with the recorded sex."""
    genotypes = deduplicate_calls(select_dosages(calls).filter(is_on_sex_chromosome()))
    counts = genotypes.groupBy("sample_id").agg(
        F.expr("count_if(startswith(variant_id, 'X')) AS n_x"),
        F.expr("count_if(startswith(variant_id, 'X') AND dosage = 1) AS n_x_het"),
        F.expr("count_if(startswith(variant_id, 'Y')) AS n_y"),
    )
    participant_counts = participants.select("sample_id", "sex").join(
        counts, "sample_id", "left"
    )
    return participant_counts.fillna(0, counts.columns[1:]).selectExpr(
        "*",
        f"""CASE WHEN n_x < {MIN_X_VARIANTS} THEN NULL
                 WHEN {MALE_X_PER_HET} * n_x_het <= n_x THEN 'M'
                 ELSE 'F' END AS inferred_sex""",
        "coalesce(sex IN ('F', 'M') AND sex != inferred_sex, false) AS mismatch",
    )


def compute_replicate_concordance(calls: DataFrame) -> DataFrame:
    """Compute genotype concordance between consecutive runs of each sample.

    Each call is exploded into the two comparisons that involve its run. These are then plain
    aggregations, so a control sample with thousands of runs does not cause skew.
    """
    runs = with_rank(
        calls.select("sample_id", "run_id").distinct(), ["run_id"], ["sample_id"]
    )
    dosages = calls.select("sample_id", "run_id", "a_id", dosage().alias("dosage"))
    comparison_calls = (
        lookup_join(dosages, runs.filter("n_ranked > 1"), ["sample_id", "run_id"])
        .selectExpr("*", "explode(array(rank, rank + 1)) AS comparison")
        .filter("comparison > 1 AND comparison <= n_ranked")
    )
    genotypes = comparison_calls.groupBy("sample_id", "comparison", "a_id").agg(
        F.expr("min(run_id) AS earlier_run"),
        F.expr("max(run_id) AS later_run"),
        F.expr(
            "max(IF(a_id IS NOT NULL AND rank < comparison, dosage, NULL)) AS earlier"
        ),
        F.expr(
            "max(IF(a_id IS NOT NULL AND rank = comparison, dosage, NULL)) AS later"
        ),
    )
    counts = genotypes.groupBy("sample_id", "comparison").agg(
        F.expr("max(later_run) AS run_id"),
        F.expr("min(earlier_run) AS previous_run_id"),
        F.expr("count(a_id) AS n_either"),
        F.expr("count(earlier, later) AS n_both"),
        F.expr("count_if(earlier = later) AS n_same"),
    )
    concordance_sql = "try_divide(n_same, n_either) AS concordance"
    return counts.selectExpr("* EXCEPT (comparison)", concordance_sql)


def compare_centres(
    calls: DataFrame, participants: DataFrame, min_maf: float = DEFAULT_MIN_MAF
) -> DataFrame:
    """Test each variant's allele frequency at each centre against all other centres combined.

    A centre with no calls for a variant still gets a row, so that dropouts can be detected.
    """
    sample_centres = participants.filter("centre IS NOT NULL").select(
        "sample_id", "centre"
    )
    sizes = sample_centres.groupBy("centre").agg(F.expr("count(*) AS n_centre"))
    n_sql = f"{sample_centres.count()}L"
    per_centre = materialize(
        partial_genotype_counts(calls, sample_centres)
        .groupBy("variant_id", "centre")
        .agg(F.expr("sum(dosage) AS alleles"))
    )
    per_variant = (
        per_centre.groupBy("variant_id")
        .agg(F.expr("sum(alleles) AS total"))
        .selectExpr("*", f"try_divide(total, 2 * {n_sql}) AS freq")
        .filter(maf_filter_sql("freq", min_maf))
    )
    rows = tiled_cross_join(per_variant, sizes).join(
        per_centre, ["variant_id", "centre"], "left"
    )
    alleles_sql = "coalesce(alleles, 0)"
    test_stats = rows.filter(f"n_centre < {n_sql}").selectExpr(
        "centre",
        "variant_id",
        "n_centre",
        f"{alleles_sql} / (2 * n_centre) AS freq_centre",
        f"(total - {alleles_sql}) / (2 * ({n_sql} - n_centre)) AS freq_others",
        f"""try_divide(2D * n_centre * ({n_sql} - n_centre) * pow(freq_centre - freq_others, 2),
                       {n_sql} * freq * (1 - freq)) AS chi2""",
    )
    return with_log10p(test_stats, "chi2")
