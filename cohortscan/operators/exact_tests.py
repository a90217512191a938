"""Exact tests for counts that are too small or too imbalanced for a chi-square test.

Both tests sum probabilities over the tables with the observed margins. A variant has no more such
tables than carriers, so exploding them into rows keeps the work proportional to the calls.
Probabilities are computed relative to the observed table's, which keeps tiny p-values accurate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.significance import MAX_LOG10P, log_factorial
from cohortscan.operators.joins import repartition_across_cluster

_CHUNK = 10_000
_TIE_TOLERANCE = 1e-7


def _explode_outcomes(
    variants: DataFrame, lower_bound: str, upper_bound: str
) -> DataFrame:
    """Explode a range into one row per ``outcome``, splitting long ranges across tasks."""
    chunks = variants.selectExpr(
        "*", f"explode(sequence({lower_bound}, {upper_bound}, {_CHUNK})) AS _first"
    )
    outcomes = f"explode(sequence(_first, least(_first + {_CHUNK - 1}, {upper_bound}))) AS outcome"
    return repartition_across_cluster(chunks, "variant_id", "_first").selectExpr(
        *variants.columns, outcomes
    )


def _log_factorial_sum_sql(*counts: str) -> str:
    return "(" + " + ".join(log_factorial(f"({count})") for count in counts) + ")"


def _score(log_p: str) -> str:
    return f"least(greatest(-({log_p}) / ln(10), 0), {MAX_LOG10P}D)"


def hardy_weinberg_test(counts: DataFrame) -> DataFrame:
    """Run the exact test of Wigginton et al. (2005) on ``n_ref``, ``n_het`` and ``n_hom``.

    The p-value is the total probability of genotype counts no more likely than those observed.
    """

    def log_weight_sql(minor_homs: str) -> str:
        hets = f"minor - 2 * {minor_homs}"
        major_homs = f"n - minor + {minor_homs}"
        return f"(({hets}) * ln(2) - {_log_factorial_sum_sql(minor_homs, hets, major_homs)})"

    margins = counts.selectExpr(
        "*",
        "n_ref + n_het + n_hom AS n",
        "least(n_ref, n_hom) AS seen",
        "n_het + 2 * seen AS minor",
    )
    log_normalizer = f"{_log_factorial_sum_sql('2 * n')} - {_log_factorial_sum_sql('n', 'minor', '2 * n - minor')}"
    observed = margins.selectExpr(
        "*",
        f"{log_weight_sql('seen')} AS weight",
        f"weight - ({log_normalizer}) AS log_p",
    )
    tables = _explode_outcomes(observed, "0L", "minor div 2").selectExpr(
        "*",
        f"IF(outcome = seen, 1, exp({log_weight_sql('outcome')} - weight)) AS ratio",
    )
    tails = tables.groupBy(*counts.columns, "log_p").agg(
        F.expr(f"sum(IF(ratio <= 1 + {_TIE_TOLERANCE}D, ratio, 0)) AS tail"),
        F.expr(f"max(ratio) <= 1 + {_TIE_TOLERANCE}D AS is_likeliest"),
    )
    return tails.selectExpr(
        *counts.columns, f"IF(is_likeliest, 0, {_score('log_p + ln(tail)')}) AS log10p"
    )


def carrier_test(counts: DataFrame, n_cases: int, n_controls: int) -> DataFrame:
    """Compare ``case_carriers`` with ``control_carriers`` using Fisher's exact test.

    The p-value is twice the smaller hypergeometric tail, capped at 1. Also adds ``expected_cases``.
    """
    cases = f"{n_cases}L"
    controls = f"{n_controls}L"
    total = f"{n_cases + n_controls}L"

    def log_weight_sql(case_carriers: str) -> str:
        control_carriers = f"(carriers - {case_carriers})"
        cells = (
            case_carriers,
            control_carriers,
            f"{cases} - {case_carriers}",
            f"{controls} - {control_carriers}",
        )
        return f"-{_log_factorial_sum_sql(*cells)}"

    margins = _log_factorial_sum_sql(cases, controls, "carriers", f"{total} - carriers")
    observed = counts.selectExpr(
        "*",
        "case_carriers + control_carriers AS carriers",
        f"{log_weight_sql('case_carriers')} AS weight",
        f"weight + {margins} - {_log_factorial_sum_sql(total)} AS log_p",
    )
    tables = _explode_outcomes(
        observed, f"greatest(0, carriers - {controls})", f"least(carriers, {cases})"
    ).selectExpr("*", f"exp({log_weight_sql('outcome')} - weight) AS ratio")
    tails = tables.groupBy(*counts.columns, "carriers", "log_p").agg(
        F.expr("sum(IF(outcome <= case_carriers, ratio, 0)) AS lower"),
        F.expr("sum(IF(outcome >= case_carriers, ratio, 0)) AS upper"),
    )
    return tails.selectExpr(
        *counts.columns,
        f"try_divide(carriers * {cases}, {total}) AS expected_cases",
        f"{_score('log_p + ln(2 * least(lower, upper))')} AS log10p",
    )
