"""Association tests over a frequency table. Rows are fitted independently, without a shuffle.

A frequency table has ``freq_cases``, ``n_cases``, ``freq_controls`` and ``n_controls``; its other
columns pass through. Bad rows never fail the job. For a row without statistics, ``status`` gives the
reason: 'invalid', 'below_maf', 'separated' (no finite maximum) or 'not_converged'.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions import firth
from cohortscan.functions.formulas import with_derived_columns
from cohortscan.functions.logistic import (
    HAS_PENALISED_MAXIMUM,
    N_TOTAL,
    with_frequency_fit,
    with_lrt_statistic,
)
from cohortscan.functions.significance import MAX_LOG10P, with_log10p

TESTS = ("wald", "lrt")
DEFAULT_MIN_MAF = 0.001
DEFAULT_TOLERANCE = 1e-10

WALD_STATISTIC = "pow(try_divide(beta, se), 2)"
# Null and NaN fail these comparisons.
HAS_VALID_FREQUENCIES = (
    "n_cases > 0 AND n_controls > 0"
    " AND freq_cases >= 0 AND freq_cases <= 1 AND freq_controls >= 0 AND freq_controls <= 1"
)
_STATUS_IS_OK = "status = 'ok'"


@dataclass(frozen=True)
class ScanOptions:
    """Options for model fitting and significance testing.

    Attributes:
        min_maf: Minimum pooled minor allele frequency. Rows below it are kept without statistics.
        test: 'wald' or 'lrt' (likelihood ratio).
        firth: Apply Firth's correction to reduce bias from rare variants and unbalanced arms.
        compat: Reproduce legacy result files, using the legacy likelihood-ratio statistic and the
            legacy Firth penalty truncated after a fixed number of iterations.
        standardized: Report ``beta`` and ``se`` per standard deviation of dosage, not per ALT copy.
        tolerance: Step size at which a Firth fit has converged. The unpenalised fit is exact.
        max_steps: Maximum iterations of a Firth fit; None means 21 under ``compat``, else 200.
        max_log10p: Upper bound on ``log10p``; None disables the cap.
    """

    min_maf: float = DEFAULT_MIN_MAF
    test: str = "wald"
    firth: bool = False
    compat: bool = False
    standardized: bool = False
    tolerance: float = DEFAULT_TOLERANCE
    max_steps: int | None = None
    max_log10p: float | None = MAX_LOG10P

    def __post_init__(self):
        if self.test not in TESTS:
            raise ValueError(f"test must be one of {TESTS}, not {self.test!r}")
        if not 0 <= self.min_maf <= 0.5:
            raise ValueError(f"min_maf must lie in [0, 0.5], not {self.min_maf}")
        if not self.tolerance > 0:
            raise ValueError(f"tolerance must be positive, not {self.tolerance}")
        if self.max_steps is not None and self.max_steps < 1:
            raise ValueError(f"max_steps must be at least 1, not {self.max_steps}")


def maf_filter_sql(freq: str, min_maf: float | str) -> str:
    """Build SQL for ``min(freq, 1 - freq) >= min_maf``, with a tolerance so equality always passes."""
    return f"least({freq}, 1 - {freq}) >= double({min_maf}) - 5e-16D"


def with_pooled_frequency(frequencies: DataFrame) -> DataFrame:
    """Add ``pooled_freq``, the ALT frequency over both arms; null for invalid rows."""
    pooled = f"(n_cases * freq_cases + n_controls * freq_controls) / {N_TOTAL}"
    return frequencies.withColumn(
        "pooled_freq", F.expr(f"IF({HAS_VALID_FREQUENCIES}, {pooled}, NULL)")
    )


def with_filter_status(
    frequencies: DataFrame, min_maf: float | str = DEFAULT_MIN_MAF
) -> DataFrame:
    """Add ``pooled_freq`` and a ``status`` of 'invalid', 'below_maf' or 'ok'. No row is dropped.

    ``min_maf`` is a number or the name of a column.
    """
    status = f"""CASE WHEN pooled_freq IS NULL THEN 'invalid'
                      WHEN {maf_filter_sql('pooled_freq', min_maf)} THEN 'ok'
                      ELSE 'below_maf' END"""
    return with_pooled_frequency(frequencies).withColumn("status", F.expr(status))


def fit_maximum_likelihood(screened: DataFrame) -> DataFrame:
    """Add the maximum-likelihood ``alpha``, ``beta`` and ``se``."""
    status = F.expr(f"IF({_STATUS_IS_OK} AND beta IS NULL, 'separated', status)")
    return with_frequency_fit(screened, _STATUS_IS_OK).withColumn("status", status)


def _with_iterative_fit(
    screened: DataFrame, fit: Column, is_solvable: str
) -> DataFrame:
    outputs = {
        "status": f"""CASE WHEN NOT {_STATUS_IS_OK} OR _solved THEN status
                           WHEN {is_solvable} THEN 'not_converged'
                           ELSE 'separated' END""",
        **{name: f"_fit.{name}" for name in ("alpha", "beta", "se")},
    }
    fitted = screened.withColumn("_fit", fit)
    return with_derived_columns(
        fitted, {"_solved": "_fit.beta IS NOT NULL"}, outputs
    ).drop("_fit")


def fit_firth(
    screened: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
    max_steps: int | None = None,
) -> DataFrame:
    """Add the Firth ``alpha`` and ``beta``, and ``se`` from the unpenalised information at that fit."""
    condition = f"{_STATUS_IS_OK} AND {HAS_PENALISED_MAXIMUM}"
    fit = firth.fit_standard_firth(condition, tolerance, max_steps or firth.MAX_STEPS)
    return _with_iterative_fit(screened, fit, HAS_PENALISED_MAXIMUM)


def fit_legacy_firth(
    screened: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
    max_steps: int | None = None,
) -> DataFrame:
    """Add estimates matching legacy result files: the legacy penalty, truncated at 21 iterations."""
    is_polymorphic = "pooled_freq > 0 AND pooled_freq < 1"
    steps = max_steps or firth.LEGACY_STEPS
    fit = firth.fit_legacy_truncated(
        f"{_STATUS_IS_OK} AND {is_polymorphic}", tolerance, steps
    )
    return _with_iterative_fit(screened, fit, is_polymorphic)


def fit_converged_legacy_firth(
    screened: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Add estimates from the legacy Firth penalty, run to convergence."""
    fit = firth.legacy_maximum(_STATUS_IS_OK, tolerance)
    return _with_iterative_fit(fit_maximum_likelihood(screened), fit, "true")


def associate(
    frequencies: DataFrame, options: ScanOptions = ScanOptions()
) -> DataFrame:
    """Add ``pooled_freq``, ``status``, ``alpha``, ``beta``, ``se`` and ``log10p`` to every row.

    ``beta`` is the log odds ratio per ALT copy, even when ALT is the major allele. The
    likelihood-ratio test adds ``lrt_stat`` as well.
    """
    screened = with_filter_status(frequencies, options.min_maf)
    if options.firth:
        fit_fn = fit_legacy_firth if options.compat else fit_firth
        fits = fit_fn(screened, options.tolerance, options.max_steps)
    else:
        fits = fit_maximum_likelihood(screened)

    if options.test == "wald":
        scored = with_log10p(fits, WALD_STATISTIC, cap=options.max_log10p)
    else:
        test_stats = with_lrt_statistic(fits, legacy=options.compat)
        scored = with_log10p(test_stats, "lrt_stat", cap=options.max_log10p)

    if not options.standardized:
        return scored
    dosage_stddev = "sqrt(2 * pooled_freq * (1 - pooled_freq))"
    return scored.withColumns(
        {name: F.expr(f"{name} * {dosage_stddev}") for name in ("beta", "se")}
    )


def with_allelic_test(frequencies: DataFrame) -> DataFrame:
    """Add the allelic ``chi2``, ``log10p`` and ``log10p_uncapped``. No model fit is needed."""
    chi2 = f"""try_divide(2D * n_cases * n_controls * pow(freq_cases - freq_controls, 2),
                          {N_TOTAL} * pooled_freq * (1 - pooled_freq))"""
    test_stats = with_pooled_frequency(frequencies).withColumn("chi2", F.expr(chi2))
    capped = f"IF(log10p_uncapped > {MAX_LOG10P}D, {MAX_LOG10P}D, log10p_uncapped)"
    scored = with_log10p(test_stats, "chi2", "log10p_uncapped", cap=None)
    return scored.withColumn("log10p", F.expr(capped))
