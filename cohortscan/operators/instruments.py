"""Two-sample Mendelian randomisation: causal effects between traits, from summary statistics.

A variant that affects the outcome only through the exposure estimates the causal effect as the
ratio of its outcome and exposure effects (the Wald ratio). Each exposure locus provides one such
instrument.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.significance import GENOME_WIDE_LOG10P, with_log10p
from cohortscan.operators.joins import lookup_join
from cohortscan.operators.results import merge_into_loci, filter_signals
from cohortscan.sources.scratch import materialize

_STUDY_PAIR_KEY = "exposure_file, outcome_file"


def choose_instruments(variants: DataFrame, max_gap: int) -> DataFrame:
    """Return each instrument's Wald ``ratio`` and inverse variance ``w``, per ordered study pair.

    An instrument is the lead variant among an exposure locus's genome-wide significant hits that
    are also present in the outcome study.
    """
    valid_variants = materialize(variants.filter("beta IS NOT NULL AND se > 0"))
    hits = filter_signals(valid_variants, GENOME_WIDE_LOG10P).filter("beta != 0")
    hits = hits.selectExpr(
        "variant_id", "file_name AS exposure_file", "beta AS pull", "log10p"
    )
    outcomes = valid_variants.selectExpr(
        "variant_id", "file_name AS outcome_file", "beta", "se"
    )
    candidates = materialize(
        lookup_join(outcomes, hits, "variant_id")
        .filter("exposure_file != outcome_file")
        .selectExpr("*", f"struct({_STUDY_PAIR_KEY}) AS file_name")
    )
    lead_variants = merge_into_loci(candidates, max_gap).selectExpr(
        "file_name", "lead_variant AS variant_id"
    )
    return candidates.join(
        lead_variants, lead_variants.columns, "left_semi"
    ).selectExpr(
        "file_name.*", "variant_id", "beta / pull AS ratio", "pow(pull / se, 2) AS w"
    )


def estimate_causal_effects(instruments: DataFrame) -> DataFrame:
    """Estimate the causal effect for each study pair.

    Returns the inverse-variance weighted ``effect``, Cochran's ``q_stat`` and the weighted
    ``median_effect``. The median is consistent as long as half the weight comes from valid
    instruments. A pair has at most one instrument per locus, so its window partition is small.
    """
    partition_sql = f"PARTITION BY {_STUDY_PAIR_KEY}"
    weighted = instruments.selectExpr(
        "*",
        f"sum(w) OVER ({partition_sql} ORDER BY ratio) AS so_far",
        f"sum(w) OVER ({partition_sql}) AS total",
        f"sum(w * ratio) OVER ({partition_sql}) AS moment",
    ).withColumn("effect", F.try_divide("moment", "total"))
    estimates = weighted.groupBy(*_STUDY_PAIR_KEY.split(", ")).agg(
        F.expr("count(*) AS n_instruments"),
        F.expr("any_value(effect) AS effect"),
        F.expr("pow(sum(w), -0.5D) AS effect_se"),
        F.expr("sum(w * pow(ratio - effect, 2)) AS q_stat"),
        F.expr(
            "min(IF(so_far >= total * (0.5D - 1e-15D), ratio, NULL)) AS median_effect"
        ),
    )
    return with_log10p(estimates, "pow(try_divide(effect, effect_se), 2)")
