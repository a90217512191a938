"""Post-processing of association results: ranking, multiple-testing correction and locus merging.

``results`` contains one or more studies, keyed by ``file_name``. The key can be heavily skewed, so
no step here shuffles a whole study into a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.loci import with_locus
from cohortscan.functions.significance import (
    GENOME_WIDE_LOG10P,
    MEDIAN_CHI2,
    SIGNAL_LOG10P,
    Z_95,
    with_log10p,
)
from cohortscan.operators.association import WALD_STATISTIC
from cohortscan.operators.joins import summary_join
from cohortscan.operators.ranking import (
    top_rows,
    with_reverse_cumulative_max,
    with_rank,
)
from cohortscan.sources.results_csv import STATISTICS, parse_lines

STUDY_KEY = ("file_name",)


def records(lines: DataFrame) -> DataFrame:
    """Parse lines and return the data records, including duplicates and untested variants."""
    return parse_lines(lines).filter("status = 'record'").drop("status", "line_text")


def filter_tested(results: DataFrame) -> DataFrame:
    """Drop rows whose ``log10p`` is null or NaN.

    Apply this before any threshold filter, because Spark treats NaN as greater than any number.
    """
    return results.filter("NOT isnan(log10p) AND log10p IS NOT NULL")


def filter_signals(results: DataFrame, threshold: float = SIGNAL_LOG10P) -> DataFrame:
    """Return the rows with ``log10p`` strictly above ``threshold``."""
    return filter_tested(results).filter(f"log10p > {threshold}D")


def filter_non_signals(
    results: DataFrame, threshold: float = SIGNAL_LOG10P
) -> DataFrame:
    """Return the tested rows with ``log10p`` at or below ``threshold``."""
    return filter_tested(results).filter(f"log10p <= {threshold}D")


def first_per_variant(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate to the first tested record per study and variant.

    Returns the statistics columns and any ``extra_columns``.
    """
    first_values = (
        F.expr(f"min_by({name}, line_id) AS {name}")
        for name in (*STATISTICS, *extra_columns)
    )
    return filter_tested(parsed).groupBy(*STUDY_KEY, "variant_id").agg(*first_values)


def _rank_by_score(results: DataFrame) -> DataFrame:
    scores = results.select(*STUDY_KEY, "variant_id", "log10p")
    return with_rank(scores, [F.desc("log10p"), "variant_id"], STUDY_KEY)


def top_variants(results: DataFrame, n: int) -> DataFrame:
    """Return each study's top ``n`` variants, with odds ratios and 95% confidence intervals.

    Capped ``log10p`` values tie, so ties are broken by descending ``|beta / se|``.
    """
    cleaned = results.withColumn("se", F.expr("IF(se > 0, se, NULL)"))
    order = [F.desc("log10p"), F.expr("abs(beta / se)").desc_nulls_last(), "variant_id"]
    return top_rows(cleaned, n, order, STUDY_KEY).selectExpr(
        *STUDY_KEY,
        "rank AS hit_rank",
        "variant_id",
        "log10p",
        "exp(beta) AS odds_ratio",
        f"exp(beta - {Z_95}D * se) AS ci_low",
        f"exp(beta + {Z_95}D * se) AS ci_high",
    )


def apply_genomic_control(results: DataFrame) -> DataFrame:
    """Divide each chi-square by its study's genomic inflation factor, if that exceeds 1.

    The inflation factor is the study's exact median chi-square divided by the median expected
    under the null hypothesis.
    """
    fitted = results.filter("beta IS NOT NULL AND se > 0")
    statistics = fitted.selectExpr(
        *STUDY_KEY, "variant_id", f"{WALD_STATISTIC} AS chi2"
    )
    ranked = with_rank(statistics, ["chi2", "variant_id"], STUDY_KEY)
    median_rows = ranked.filter("2 * rank BETWEEN n_ranked AND n_ranked + 2")
    inflation = median_rows.groupBy(*STUDY_KEY).agg(
        F.expr(f"avg(chi2) / {MEDIAN_CHI2}D AS inflation")
    )
    adjusted = summary_join(
        ranked.drop("rank", "n_ranked"), inflation, STUDY_KEY
    ).selectExpr("*", "chi2 / greatest(inflation, 1) AS chi2_adjusted")
    return with_log10p(adjusted, "chi2_adjusted", "log10p_adjusted")


def correct_for_multiple_testing(
    results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Compute Benjamini-Hochberg q-values and Bonferroni-adjusted p-values, all in log space."""
    ranked = _rank_by_score(results)
    bh_adjusted = with_reverse_cumulative_max(
        ranked, "log10p + log10(rank / n_ranked)", "best", STUDY_KEY
    )
    return bh_adjusted.selectExpr(
        *STUDY_KEY,
        "variant_id",
        "log10p",
        "greatest(best, 0) AS log10q",
        "greatest(log10p - log10(n_ranked), 0) AS log10p_bonferroni",
        f"log10q >= -log10({false_discovery_rate}D) - 1e-14D AS is_discovery",
    )


def quantile_pairs(results: DataFrame, top_n: int, step: int) -> DataFrame:
    """Return observed and expected ``log10p`` values for a Q-Q plot.

    Downsamples to the first ``top_n`` ranks, every ``step``-th rank and the last rank.
    """
    rank_filter = f"rank <= {top_n} OR rank % {step} = 0 OR rank = n_ranked"
    return (
        _rank_by_score(results)
        .filter(rank_filter)
        .selectExpr(
            *STUDY_KEY,
            "rank AS score_rank",
            "n_ranked AS n_tested",
            "log10p AS observed",
            "-log10((rank - 0.5D) / n_ranked) AS expected",
        )
    )


def score_quantiles(parsed: DataFrame, per_milles: tuple[int, ...]) -> DataFrame:
    """Compute approximate ``log10p`` quantiles for each study's rare and common variants.

    The relative rank error is at most 0.01%.
    """
    banded = (
        filter_tested(parsed)
        .filter("freq_controls IS NOT NULL")
        .selectExpr(
            *STUDY_KEY,
            "IF(freq_controls BETWEEN 0.05D AND 0.95D, 'common', 'rare') AS band",
            "log10p",
        )
    )
    fractions = [per_mille / 1000 for per_mille in per_milles]
    quantiles = banded.groupBy(*STUDY_KEY, "band").agg(
        F.expr("count(*) AS n_tested"),
        F.percentile_approx("log10p", fractions).alias("scores"),
    )
    exploded = F.inline(F.arrays_zip(F.lit(list(per_milles)), "scores")).alias(
        "per_mille", "log10p"
    )
    return quantiles.select("*", exploded).select(
        *STUDY_KEY, "band", "per_mille", "n_tested", "log10p"
    )


def merge_into_loci(
    results: DataFrame, max_gap: int, threshold: float = GENOME_WIDE_LOG10P
) -> DataFrame:
    """Merge hits at most ``max_gap`` bp apart into loci, each with its lead variant.

    Hits in the same bin of ``max_gap`` bp always belong to the same locus. They are pre-aggregated,
    so the window functions process one row per bin regardless of the number of hits.
    """
    hits = with_locus(filter_signals(results, threshold)).filter("bp IS NOT NULL")
    bins = hits.groupBy(*STUDY_KEY, "chrom", F.expr(f"bp div {max_gap + 1}")).agg(
        F.expr("min(bp) AS start_bp"),
        F.expr("max(bp) AS end_bp"),
        F.expr("count(*) AS n_hits"),
        F.expr("min(struct(-log10p, bp, variant_id, log10p)) AS best"),
    )
    chrom_window = "OVER (PARTITION BY file_name, chrom ORDER BY start_bp)"
    gaps = bins.selectExpr("*", f"start_bp - lag(end_bp) {chrom_window} AS gap")
    numbered = gaps.selectExpr(
        "*", f"count_if(gap > {max_gap}) {chrom_window} AS locus"
    )
    loci = numbered.groupBy(*STUDY_KEY, "chrom", "locus").agg(
        F.expr("min(start_bp) AS start_bp"),
        F.expr("max(end_bp) AS end_bp"),
        F.expr("sum(n_hits) AS n_hits"),
        F.expr("min(best).variant_id AS lead_variant"),
        F.expr("min(best).log10p AS lead_log10p"),
    )
    return loci.drop("locus")


def check_replication(
    discovery: DataFrame, replication: DataFrame, threshold: float = SIGNAL_LOG10P
) -> DataFrame:
    """Classify each discovery signal by whether it replicates with the same effect direction."""

    def select_with_suffix(results: DataFrame, suffix: str) -> DataFrame:
        renamed = (f"{name} AS {name}_{suffix}" for name in ("beta", "log10p"))
        return results.selectExpr("variant_id", *renamed)

    signals = select_with_suffix(filter_signals(discovery, threshold), "discovery")
    return signals.join(
        select_with_suffix(replication, "replication"), "variant_id", "left"
    ).selectExpr(
        "*",
        f"""CASE WHEN beta_discovery IS NULL OR beta_replication IS NULL THEN 'untested'
                 WHEN log10p_replication <= {threshold}D THEN 'not_significant'
                 WHEN sign(beta_discovery) * sign(beta_replication) > 0 THEN 'replicated'
                 ELSE 'opposite' END AS verdict""",
    )
