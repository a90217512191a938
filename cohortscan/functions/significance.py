"""Log-scale tail probabilities, computed with native Spark SQL expressions."""

import math
from functools import cache

import numpy as np
from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import DataFrame

from cohortscan.functions.formulas import with_derived_columns

# Scores are -log10(p). The cap is the score of the smallest positive double, 5e-324.
MAX_LOG10P = 323.3062153
# Nominal significance threshold for plots, about p = 0.05.
SIGNAL_LOG10P = 1.3
# Genome-wide significance (p = 5e-8), as -log10(p) and as a 1-df chi-square statistic.
GENOME_WIDE_LOG10P = 7.30103
GENOME_WIDE_CHI2 = 29.7167855
# The median of the 1-df chi-square distribution, and the 97.5% quantile of the standard normal.
MEDIAN_CHI2 = 0.4549364231
Z_95 = 1.959964


def _scaled_erfc(z: float) -> float:
    """Return ``erfc(z) * exp(z^2)``.

    For large z, uses Abramowitz and Stegun's continued fraction 7.1.14.
    """
    if z < 20:
        return math.erfc(z) * math.exp(z * z)
    fraction = z
    for k in range(20, 0, -1):
        fraction = z + k / 2 / fraction
    return 1 / (fraction * math.sqrt(math.pi))


@cache
def _tail_polynomial() -> str:
    """Return SQL for P in ``ln erfc(z) = -z^2 + ln(1 - s) + s*P(s)``, where ``s = z / (3 + z)``.

    Spark has no erfc. P is smooth on [0, 1], so a single interpolating polynomial is accurate to
    1e-12 for every z, without underflow.
    """

    def evaluate_exact(s: float) -> float:
        return math.log(_scaled_erfc(3 * s / (1 - s)) / (1 - s)) / s

    series = Chebyshev.interpolate(np.vectorize(evaluate_exact), 18, domain=[0, 1])
    *lower_coefficients, leading_coefficient = series.convert(
        kind=Polynomial
    ).coef.tolist()
    sql = f"{leading_coefficient!r}D"
    for coefficient in reversed(lower_coefficients):
        sql = f"{coefficient!r}D + _s * ({sql})"
    return sql


def with_log10p(
    df: DataFrame,
    statistic: str,
    output_col: str = "log10p",
    cap: float | None = MAX_LOG10P,
) -> DataFrame:
    """Add the upper-tail -log10 p-value of a 1-df chi-square ``statistic`` (a SQL expression).

    A negative statistic yields 0. Null or NaN yields null, so a failed fit is never mistaken for
    a significant result. Pass ``cap=None`` to disable the cap.
    """
    steps = {
        "_x": f"nanvl(double({statistic}), NULL)",
        "_z": "sqrt(IF(_x <= 0, 0, _x) / 2)",
        "_s": "nanvl(_z / (3 + _z), 1)",
        "_score": f"(_z * _z + log1p(_z / 3) - _s * ({_tail_polynomial()})) / ln(10)",
    }
    capped = "_score" if cap is None else f"IF(_score > {cap}D, {cap}D, _score)"
    return with_derived_columns(df, steps, {output_col: capped})


def log_factorial(count: str) -> str:
    """Return SQL for ``ln(count!)``: exact up to 20, then Stirling's series (accurate to 1e-12)."""
    k = f"double({count})"
    correction = f"(1 / 12 - (1 / 360 - pow({k}, -2) / 1260) * pow({k}, -2)) / {k}"
    stirling = f"({k} + 0.5D) * ln({k}) - {k} + ln(2 * pi()) / 2 + {correction}"
    return f"IF({count} <= 20, ln(factorial(int({count}))), {stirling})"
