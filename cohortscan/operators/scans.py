"""Extensions of the two-arm study: stratified, per-diagnosis, genotype and polygenic analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.logistic import with_frequency_fit, with_genotype_fit
from cohortscan.functions.significance import with_log10p
from cohortscan.operators.association import with_pooled_frequency
from cohortscan.operators.cohorts import Arms
from cohortscan.operators.frequencies import (
    select_dosages,
    deduplicate_calls,
    sum_alleles,
    to_frequencies,
)
from cohortscan.operators.genotypes import partial_genotype_counts
from cohortscan.operators.joins import tiled_cross_join, lookup_join, summary_join
from cohortscan.sources.scratch import materialize


def count_by_stratum(
    labelled_calls: DataFrame, members: DataFrame, stratum: str
) -> DataFrame:
    """Compute each arm's allele count and sample size per variant and stratum.

    ``stratum`` names a column of ``members``. Strata with no cases or no controls are dropped.
    """
    sizes = members.groupBy(stratum).agg(
        F.expr("count_if(is_case) AS n_cases"),
        F.expr("count_if(is_control) AS n_controls"),
    )
    valid_strata = sizes.filter("n_cases > 0 AND n_controls > 0")
    return summary_join(sum_alleles(labelled_calls, [stratum]), valid_strata, stratum)


def mantel_haenszel(counts: DataFrame) -> DataFrame:
    """Compute each variant's Mantel-Haenszel odds ratio and test from per-stratum allele counts.

    A stratum with no carriers contributes zero to every sum, so its row can be omitted.
    """
    contingency_tables = counts.selectExpr(
        "variant_id",
        "double(alleles_cases) AS a",
        "2D * n_cases - alleles_cases AS b",
        "double(alleles_controls) AS c",
        "2D * n_controls - alleles_controls AS d",
        "2D * (n_cases + n_controls) AS t",
    )
    variance = "(a + b) * (c + d) * (a + c) * (b + d) / (t * t * (t - 1))"
    combined = contingency_tables.groupBy("variant_id").agg(
        F.expr("try_divide(sum(a * d / t), sum(b * c / t)) AS odds_ratio"),
        F.expr(
            f"try_divide(pow(sum((a * d - b * c) / t), 2), sum({variance})) AS chi2"
        ),
    )
    return with_log10p(combined, "chi2")


def contrast_sexes(fits: DataFrame) -> DataFrame:
    """Pivot each variant's fits on ``sex`` ('F' and 'M') and test the difference in effect size."""
    pivot_exprs = (
        F.expr(f"max(IF(sex = '{code}', {name}, NULL)) AS {name}_{sex}")
        for code, sex in (("F", "female"), ("M", "male"))
        for name in ("beta", "se")
    )
    pivoted = (
        fits.filter("beta IS NOT NULL").groupBy("variant_id").agg(*pivot_exprs).dropna()
    )
    return pivoted.selectExpr(
        "*", "(beta_male - beta_female) / hypot(se_male, se_female) AS z_diff"
    )


def compare_fits(calls: DataFrame, arms: Arms) -> DataFrame:
    """Fit each variant twice: on observed genotype counts, and on allele frequencies alone.

    The arms must be disjoint. The fits agree where genotypes are in Hardy-Weinberg proportions.
    """

    def genotype_counts_sql(arm_flag: str, arm_size: int) -> str:
        hets, homs = (
            f"sum(IF({arm_flag}, {column}, 0))" for column in ("n_het", "n_hom")
        )
        return f"array({arm_size} - {hets} - {homs}, {hets}, {homs})"

    genotype_counts = (
        partial_genotype_counts(calls, arms.members)
        .groupBy("variant_id")
        .agg(
            F.expr(f"{genotype_counts_sql('is_case', arms.n_cases)} AS cases"),
            F.expr(f"{genotype_counts_sql('is_control', arms.n_controls)} AS controls"),
        )
    )
    allele_counts = genotype_counts.selectExpr(
        "*",
        *(f"{arm}[1] + 2 * {arm}[2] AS alleles_{arm}" for arm in ("cases", "controls")),
    )
    frequencies = with_pooled_frequency(to_frequencies(allele_counts, arms))
    fits = with_frequency_fit(with_genotype_fit(frequencies))
    return fits.select("variant_id", "beta_observed", "se_observed", "beta", "se")


def frequencies_by_diagnosis(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """Build a frequency table per diagnosis ``code``, using everyone without it as controls.

    Participants with null diagnoses are excluded. Each call is counted once in the overall total,
    under a null code, and once for each of its sample's codes. Control counts are derived by
    subtraction, so the cost scales with recorded diagnoses rather than all participant-code pairs.
    """
    sample_codes = participants.filter("diagnoses IS NOT NULL").selectExpr(
        "sample_id", "array_union(diagnoses, array(NULL)) AS codes"
    )
    sizes = sample_codes.selectExpr("explode(codes) AS code").groupBy("code").count()
    counts = (
        lookup_join(select_dosages(calls), sample_codes, "sample_id")
        .selectExpr("variant_id", "dosage", "explode(codes) AS code")
        .groupBy("variant_id", "code")
        .agg(F.expr("sum(dosage) AS alleles"))
    )
    # Each window has one row per code. The null-code row holds the total, so it is the maximum.
    with_totals = counts.selectExpr(
        "*", "max(alleles) OVER (PARTITION BY variant_id) AS total"
    )
    return to_frequencies(
        summary_join(with_totals, sizes, "code").selectExpr(
            "code",
            "variant_id",
            "alleles AS alleles_cases",
            "total - alleles AS alleles_controls",
            "count AS n_cases",
            f"{sample_codes.count()}L - count AS n_controls",
        )
    )


def score_samples(
    calls: DataFrame, samples: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute the polygenic score per sample and study as the sum of ``beta`` times dosage.

    ``weights`` has one row per ``file_name`` and ``variant_id``. ``z_score`` standardizes the score
    across all samples, and is null if the scores have zero variance.
    """
    weights = materialize(weights.select("file_name", "variant_id", "beta"))
    scored_variants = weights.select("variant_id")
    matched_calls = lookup_join(
        select_dosages(calls), scored_variants, "variant_id", "left_semi"
    )
    carrier_scores = (
        lookup_join(deduplicate_calls(matched_calls), weights, "variant_id")
        .groupBy("sample_id", "file_name")
        .agg(F.expr("count(*) AS n_carried"), F.expr("sum(beta * dosage) AS score"))
    )
    sample_study_pairs = tiled_cross_join(
        samples.select("sample_id"), weights.select("file_name").distinct()
    )
    joined = sample_study_pairs.join(carrier_scores, ["sample_id", "file_name"], "left")
    scores = materialize(joined.fillna(0, ["n_carried", "score"]))
    study_stats = scores.groupBy("file_name").agg(
        F.expr("avg(score) AS mean"), F.expr("stddev_pop(score) AS deviation")
    )
    return summary_join(scores, study_stats, "file_name").selectExpr(
        "file_name",
        "sample_id",
        "n_carried",
        "score",
        "IF(deviation > 1e-13D * abs(mean), (score - mean) / deviation, NULL) AS z_score",
    )
