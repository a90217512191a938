"""Operators for the allele frequency summaries that partner sites share instead of genotypes."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.formulas import with_derived_columns
from cohortscan.functions.logistic import N_TOTAL
from cohortscan.functions.significance import GENOME_WIDE_CHI2, with_log10p
from cohortscan.functions.versions import latest_per_key
from cohortscan.operators.association import (
    DEFAULT_MIN_MAF,
    HAS_VALID_FREQUENCIES,
    WALD_STATISTIC,
    fit_maximum_likelihood,
    with_filter_status,
)
from cohortscan.operators.frequencies import FREQUENCY_COLUMNS

REVISION_KEY = ("variant_id", "trait", "site")
REVISION_ORDER = ("reported_at", "summary_id")
ARM_COLUMNS = FREQUENCY_COLUMNS[1:]
REPORTED_FREQUENCIES = ("freq_cases", "freq_controls", "freq_pooled")


def distinct_summaries(summaries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the frequency table for all revisions, with duplicate deliveries removed."""
    return summaries.selectExpr(
        "summary_id", *FREQUENCY_COLUMNS, *extra_columns
    ).distinct()


def latest_revisions(
    summaries: DataFrame, columns: Sequence[str] = ARM_COLUMNS
) -> DataFrame:
    """Return ``columns`` of the latest row per trait, site and variant, even if it is invalid."""
    projected = summaries.selectExpr(*REVISION_KEY, *REVISION_ORDER, *columns)
    return latest_per_key(projected, REVISION_KEY, REVISION_ORDER)


def with_recovered_controls(summaries: DataFrame) -> DataFrame:
    """Derive ``freq_controls`` from ``freq_pooled`` and ``freq_cases``, or null if invalid.

    Values within 1e-12 of 0 or 1 are rounded to that bound to allow for floating-point error.
    """
    inputs_valid = (
        "n_cases > 0 AND n_controls > 0"
        " AND freq_cases BETWEEN 0 AND 1 AND freq_pooled BETWEEN 0 AND 1"
    )
    intermediates = {
        "_implied": f"try_divide({N_TOTAL} * freq_pooled - n_cases * freq_cases, n_controls)"
    }
    recovered = f"""CASE WHEN ({inputs_valid}) IS NOT TRUE THEN NULL
                         WHEN abs(_implied) <= 1e-12D THEN 0
                         WHEN abs(_implied - 1) <= 1e-12D THEN 1
                         WHEN _implied BETWEEN 0 AND 1 THEN _implied END"""
    return with_derived_columns(summaries, intermediates, {"freq_controls": recovered})


def pool_controls(summaries: DataFrame) -> DataFrame:
    """Pool all valid control groups per variant, weighting frequencies by sample size."""
    valid_controls = summaries.filter(
        "n_controls > 0 AND freq_controls BETWEEN 0 AND 1"
    )
    return valid_controls.groupBy("variant_id").agg(
        F.expr("sum(n_controls * freq_controls) / sum(n_controls) AS freq_controls"),
        F.expr("sum(n_controls) AS n_controls"),
    )


def harmonize(summaries: DataFrame) -> DataFrame:
    """Normalize the latest revisions to one canonical id and effect allele per variant.

    Ids are uppercased and any leading 'CHR' is stripped. Where rows disagree on which of two
    single-letter alleles is REF, a majority vote decides, with ties broken alphabetically.
    Adds ``harmonized_id`` and a ``status`` of 'kept', 'flipped' or 'bad_id', and replaces the
    frequencies of flipped rows with ``1 - frequency``. Each variant's voting window has one row per
    trait, site and original id.
    """
    upper = (
        f"translate(variant_id, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    intermediates = {
        "_upper": upper,
        "_plain": "IF(startswith(_upper, 'CHR'), substring(_upper, 4), _upper)",
        "_split": "split(_plain, '_')",
        "_parts": "IF(size(_split) = 4 AND NOT array_contains(_split, ''), _split, NULL)",
    }
    candidate_ids = {
        "_as_written": "IF(_parts IS NULL, NULL, _plain)",
        "_turned": """IF(length(_parts[2]) = 1 AND length(_parts[3]) = 1,
                         concat_ws('_', _parts[0], _parts[1], _parts[3], _parts[2]), NULL)""",
    }
    variant_key = "coalesce(least(_as_written, _turned), variant_id)"
    vote_margin = (
        f"sum(IF(_as_written <= _turned, 1, -1)) OVER (PARTITION BY {variant_key})"
    )
    with_flip_flag = with_derived_columns(
        summaries, intermediates, candidate_ids
    ).selectExpr("*", f"(_as_written <= _turned) != ({vote_margin} >= 0) AS _outvoted")
    return with_flip_flag.selectExpr(
        *(name for name in summaries.columns if name not in REPORTED_FREQUENCIES),
        "IF(_as_written IS NULL, 'bad_id', IF(_outvoted, 'flipped', 'kept')) AS status",
        "IF(_outvoted, _turned, _as_written) AS harmonized_id",
        *(
            f"""IF(_as_written IS NOT NULL AND {name} BETWEEN 0 AND 1,
                   IF(_outvoted, 1 - {name}, {name}), NULL) AS {name}"""
            for name in REPORTED_FREQUENCIES
        ),
    )


def standardize_summaries(summaries: DataFrame) -> DataFrame:
    """Return one harmonized row per trait, site and variant, deriving missing control frequencies.

    If a site reported the same variant under different ids, only its latest row is kept.
    """
    latest = latest_revisions(summaries, [*ARM_COLUMNS, "freq_pooled"])
    harmonized = (
        harmonize(latest)
        .filter("status != 'bad_id'")
        .selectExpr(
            "* EXCEPT (variant_id, harmonized_id, status)",
            "harmonized_id AS variant_id",
            "freq_controls AS reported",
        )
    )
    recovered = with_recovered_controls(
        latest_per_key(harmonized, REVISION_KEY, REVISION_ORDER)
    )
    filled = recovered.withColumn(
        "freq_controls", F.coalesce("reported", "freq_controls")
    )
    return filled.drop("reported")


def combine_effects(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a fixed-effect meta-analysis of ``beta`` and ``se``, with Cochran's Q and I-squared."""
    weighted = fits.filter("beta IS NOT NULL").selectExpr(
        *by, "beta", "pow(se, -2) AS weight"
    )
    sums = weighted.groupBy(*by).agg(
        F.expr("count(*) AS n_sites"),
        F.expr("sum(weight) AS total"),
        F.expr("sum(weight * beta) AS linear"),
        F.expr("sum(weight * beta * beta) AS squared"),
    )
    combined = sums.selectExpr(
        *by,
        "n_sites",
        "linear / total AS meta_beta",
        "pow(total, -0.5D) AS meta_se",
        "IF(n_sites = 1, 0, greatest(0, squared - linear * linear / total)) AS q_stat",
        """CASE WHEN n_sites = 1 THEN NULL
                WHEN q_stat > n_sites - 1 THEN 1 - (n_sites - 1) / q_stat
                ELSE 0 END AS i2""",
    )
    return with_log10p(combined, "pow(meta_beta / meta_se, 2)")


def project_discoveries(
    summaries: DataFrame,
    scenarios: Sequence[tuple[int, int]],
    by: Sequence[str],
    min_maf: float = DEFAULT_MIN_MAF,
) -> DataFrame:
    """Count tested and genome-wide significant rows under each sample size scenario.

    A scenario is a pair of multipliers for the case and control counts.
    """
    factors = ", ".join(
        f"({int(cases)}, {int(controls)})" for cases, controls in scenarios
    )
    scenario_rows = summaries.filter(HAS_VALID_FREQUENCIES).selectExpr(
        "*", f"inline(array({factors})) AS (case_factor, control_factor)"
    )
    scaled = scenario_rows.withColumns(
        {
            "n_cases": F.expr("double(n_cases) * case_factor"),
            "n_controls": F.expr("double(n_controls) * control_factor"),
        }
    )
    fits = fit_maximum_likelihood(with_filter_status(scaled, min_maf))
    return fits.groupBy(*by, "case_factor", "control_factor").agg(
        F.expr("count(beta) AS n_tested"),
        F.expr(f"count_if({WALD_STATISTIC} > {GENOME_WIDE_CHI2}) AS n_significant"),
    )
