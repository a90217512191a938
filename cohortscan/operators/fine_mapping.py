"""Which variants of a locus are causal, by approximate Bayes factors (Wakefield 2009).

Factors are kept as logarithms and taken relative to the largest in their locus, so none overflows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.formulas import with_derived_columns
from cohortscan.functions.loci import with_locus
from cohortscan.operators.joins import summary_join
from cohortscan.operators.results import merge_into_loci
from cohortscan.sources.scratch import materialize

# The prior standard deviation of a causal log odds ratio.
PRIOR_EFFECT_SD = 0.2
# The prior chance that a variant is causal in one given study, and in both (Giambartolomei 2014).
PRIOR_ONE_TRAIT = 1e-4
PRIOR_BOTH_TRAITS = 1e-5

_LOCUS_KEY = ("file_name", "chrom", "start_bp", "end_bp")
_HAS_VALID_FIT = "beta IS NOT NULL AND se > 0"
_MARGINAL_SD = f"hypot({PRIOR_EFFECT_SD}D, se)"
_LOG_BAYES_FACTOR = f"""ln(se) - ln({_MARGINAL_SD})
    + least(pow(beta / se * ({PRIOR_EFFECT_SD}D / {_MARGINAL_SD}), 2) / 2, 1e300D)"""


def _assign_to_loci(
    variants: DataFrame, candidates: DataFrame, max_gap: int
) -> DataFrame:
    """The ``candidates`` within half a gap of a locus of ``variants``, each with that locus."""
    low = f"(start_bp - {max_gap // 2})"
    high = f"(end_bp + {max_gap // 2})"
    bins = (
        f"explode(sequence({low} div {max_gap + 1}, {high} div {max_gap + 1})) AS bin"
    )
    loci = merge_into_loci(variants, max_gap).selectExpr(*_LOCUS_KEY, bins)
    binned = with_locus(candidates).selectExpr("*", f"bp div {max_gap + 1} AS bin")
    near = summary_join(binned, loci, ["file_name", "chrom", "bin"])
    return materialize(near.filter(f"bp BETWEEN {low} AND {high}"))


def _with_locus_totals(rows: DataFrame, *totals: str) -> DataFrame:
    return summary_join(
        rows, rows.groupBy(*_LOCUS_KEY).agg(*map(F.expr, totals)), _LOCUS_KEY
    )


def credible_variants(variants: DataFrame, max_gap: int, coverage: float) -> DataFrame:
    """Each locus's likeliest variants, until their ``cumulative`` posterior is ``coverage``."""
    variants = materialize(variants)
    factors = variants.filter(_HAS_VALID_FIT).selectExpr(
        "*", f"{_LOG_BAYES_FACTOR} AS log_factor"
    )
    near = _with_locus_totals(
        _assign_to_loci(variants, factors, max_gap), "max(log_factor) AS peak"
    )
    weighed = _with_locus_totals(
        near.selectExpr("*", "exp(log_factor - peak) AS factor"),
        "sum(factor) AS total",
        "count(*) AS n_candidates",
    ).selectExpr("*", "factor / total AS posterior")
    # Variants below this can't fill the rest even all together, so they needn't be ranked.
    likely = weighed.filter(f"posterior * n_candidates >= {(1 - coverage) / 2}D")
    order = "OVER (PARTITION BY file_name, chrom, start_bp ORDER BY posterior DESC, variant_id)"
    ranked = likely.selectExpr(
        *_LOCUS_KEY,
        "n_candidates",
        "variant_id",
        f"row_number() {order} AS set_rank",
        "posterior",
        f"sum(posterior) {order} AS cumulative",
    )
    before = ranked.selectExpr("*", f"lag(cumulative, 1, 0) {order} AS before")
    return before.filter(f"before < {coverage}D").drop("before")


def colocalize(variants: DataFrame, max_gap: int) -> DataFrame:
    """For each two studies and locus, the chances that neither, one or both have a causal variant.

    ``p_shared`` is the chance of one variant for both, and ``p_distinct`` that of two different
    ones. Only the variants that both studies fitted are used.
    """
    factors = materialize(
        variants.filter(_HAS_VALID_FIT).selectExpr(
            "*", f"{_LOG_BAYES_FACTOR} AS log_factor"
        )
    )
    a, b = (factors.selectExpr("variant_id", f"struct(*) AS {end}") for end in "ab")
    both = materialize(
        a.join(b, "variant_id")
        .filter("a.file_name < b.file_name")
        .selectExpr(
            "array(a.file_name, b.file_name) AS file_name",
            "variant_id",
            "greatest(a.log10p, b.log10p) AS log10p",
            "a.log_factor AS log_a",
            "b.log_factor AS log_b",
        )
    )
    near = _assign_to_loci(both, both, max_gap)
    sums = (
        _with_locus_totals(near, "max(log_a) AS peak_a", "max(log_b) AS peak_b")
        .groupBy(*_LOCUS_KEY, "peak_a", "peak_b")
        .agg(
            F.expr("count(*) AS n_variants"),
            F.expr("sum(exp(log_a - peak_a)) AS sum_a"),
            F.expr("sum(exp(log_b - peak_b)) AS sum_b"),
            F.expr("sum(exp(log_a - peak_a) * exp(log_b - peak_b)) AS sum_ab"),
        )
    )
    # The logarithm of a weight of zero is null.
    weights = {
        "_neither": "-peak_a - peak_b",
        "_only_a": f"ln({PRIOR_ONE_TRAIT}D * sum_a) - peak_b",
        "_only_b": f"ln({PRIOR_ONE_TRAIT}D * sum_b) - peak_a",
        "_distinct": f"ln({PRIOR_ONE_TRAIT**2}D * (sum_a * sum_b - sum_ab))",
        "_shared": f"ln({PRIOR_BOTH_TRAITS}D * sum_ab)",
    }
    relative = {name: f"coalesce(exp({name} - _top), 0)" for name in weights}
    totals = {
        "_top": f"greatest({', '.join(weights)})",
        "_total": " + ".join(relative.values()),
    }
    chances = {f"p{name}": f"{weight} / _total" for name, weight in relative.items()}
    return with_derived_columns(sums, weights | totals, chances).selectExpr(
        "file_name[0] AS file_a",
        "file_name[1] AS file_b",
        *_LOCUS_KEY[1:],
        "n_variants",
        *chances,
    )
