"""Logistic regression of case status on dosage, solved in closed form by Spark expressions.

The log-odds of being a case are modelled as ``alpha + beta * g`` for ALT dosage ``g``. The fit is a
2 x 3 arm-by-genotype table matching the given arm sizes, allele frequencies and pooled genotype
frequencies. These constraints leave one free parameter, the proportion ``t`` in the top right cell::

                 g = 0      g = 1       g = 2
    one arm      a + t    2 * (e - t)     t
    other arm    c - t    2 * (b + t)   d - t

The log-odds are linear in ``g`` when ``(a+t) * t * (b+t)^2 = (c-t) * (d-t) * (e-t)^2``. The quartic
terms cancel, so the fit is the root of a cubic and needs no iteration.

Required input columns are ``freq_cases``, ``n_cases``, ``freq_controls``, ``n_controls``
and ``pooled_freq``.
"""

from pyspark.sql import DataFrame

from cohortscan.functions.formulas import with_derived_columns

N_TOTAL = "(double(n_cases) + n_controls)"

# Homozygotes required by an arm's allele frequency, minus the total expected under Hardy-Weinberg.
_SEPARATION_MARGIN = (
    "greatest(n_cases * (2 * freq_cases - 1), n_controls * (2 * freq_controls - 1))"
    f" - {N_TOTAL} * (pooled_freq * pooled_freq - 1e-15D)"
)

# The likelihood has a finite maximum if all six cells can be positive.
HAS_MAXIMUM = (
    "least(freq_cases, freq_controls) > 0 AND greatest(freq_cases, freq_controls) < 1"
    f" AND {_SEPARATION_MARGIN} < 0"
)

# Asymptotically, the log-likelihood increases by the separation margin per unit of beta, while
# Firth's penalty decreases by 0.5.
HAS_PENALISED_MAXIMUM = (
    f"pooled_freq > 0 AND pooled_freq < 1 AND {_SEPARATION_MARGIN} < 0.5D"
)

# Count the minor allele in the smaller arm to avoid losing precision in small cells.
_ORIENTATION_STEPS = {
    "_flip": "pooled_freq > 0.5D",
    "_swap": "n_cases > n_controls",
    "_small": "least(n_cases, n_controls) / _n",
    "_e": "_small * abs(int(_flip) - IF(_swap, freq_controls, freq_cases))",
    "_rest": "(1 - _small) * abs(int(_flip) - IF(_swap, freq_cases, freq_controls))",
}

# Substituting t = u - _shift gives the depressed cubic u^3 + 3*_p*u = 2*_q.
_CUBIC_STEPS = {
    "_a": "_small - 2 * _e",
    "_b": "_rest - _d",
    "_c": "1 - _small - 2 * _rest + _d",
    "_shift": "(_b * (2 * _a + _b) - _c * _d - _e * (2 * (_c + _d) + _e)) / 3",
    "_linear": "_a * _b * _b + _e * (2 * _c * _d + (_c + _d) * _e)",
    "_p": "_linear / 3 - _shift * _shift",
    "_q": "0.5D * (_shift * _linear + _c * _d * _e * _e) - _shift * _shift * _shift",
    "_cardano": "cbrt(_q + IF(_q < 0, -1D, 1D) * sqrt(abs(_q * _q + _p * _p * _p)))",
}
_SINGLE_REAL_ROOT = "_cardano - try_divide(_p, _cardano) - _shift"

# Each genotype's fitted odds and its weight in the information matrix.
_CELL_STEPS = {
    "_odds0": "try_divide(_a + _t, _c - _t)",
    "_odds1": "try_divide(_e - _t, _b + _t)",
    "_odds2": "try_divide(_t, _d - _t)",
    "_w0": "try_divide((_a + _t) * (_c - _t), _a + _c)",
    "_w1": "IF(_e + _b > 0, 2 * (_e - _t) * (_b + _t) / (_e + _b), 0)",
    "_w2": "IF(_d > 0, _t * (_d - _t) / _d, 0)",
}
_SIGN = "IF(_flip = _swap, 1D, -1D)"
_SLOPE = "ln(IF(_w0 >= _w2, try_divide(_odds1, _odds0), try_divide(_odds2, _odds1)))"
_STANDARD_ERROR = (
    "sqrt(try_divide(_w0 + _w1 + _w2, _n * (_w1 * (_w0 + _w2) + 4 * _w0 * _w2)))"
)


def with_frequency_fit(frequencies_df: DataFrame, condition: str = "true") -> DataFrame:
    """Add ``alpha``, ``beta`` and ``se``, assuming Hardy-Weinberg genotype frequencies.

    They are null unless the SQL ``condition`` holds and a finite maximum exists. With these
    frequencies the cubic has exactly one real root.
    """
    steps = {
        "_n": f"IF({condition} AND {HAS_MAXIMUM}, {N_TOTAL}, NULL)",
        **_ORIENTATION_STEPS,
        "_d": "(_e + _rest) * (_e + _rest)",
        **_CUBIC_STEPS,
        "_t": _SINGLE_REAL_ROOT,
        **_CELL_STEPS,
        "_beta": f"IF(freq_cases = freq_controls, 0 * _n, {_SIGN} * {_SLOPE})",
    }
    outputs = {
        "alpha": "IF(_swap, -1D, 1D) * ln(_odds1) - _beta",
        "beta": "_beta",
        "se": f"IF(_beta IS NULL, NULL, {_STANDARD_ERROR})",
    }
    return with_derived_columns(frequencies_df, steps, outputs)


def with_genotype_fit(counts_df: DataFrame) -> DataFrame:
    """Add ``beta_observed`` and ``se_observed``, using the observed genotype frequencies.

    Also requires ``cases`` and ``controls``: arrays of sample counts for dosages 0, 1 and 2.
    The results are null unless the arms' dosages overlap, as otherwise the maximum is infinite or
    not unique. An excess of heterozygotes can give the cubic two more real roots, both on one side
    of the range in which all cells are positive.
    """

    def can_exceed(arm: str, other_arm: str) -> str:
        max_dosage = f"IF({arm}[2] > 0, 2, sign({arm}[1]))"
        min_dosage = f"IF({other_arm}[0] > 0, 0, 2 - sign({other_arm}[1]))"
        return f"{max_dosage} > {min_dosage}"

    overlap = f"{can_exceed('cases', 'controls')} AND {can_exceed('controls', 'cases')}"
    steps = {
        "_n": f"IF({overlap}, {N_TOTAL}, NULL)",
        **_ORIENTATION_STEPS,
        "_d": "IF(_flip, cases[0] + controls[0], cases[2] + controls[2]) / _n",
        **_CUBIC_STEPS,
        "_no_hets": "cases[1] + controls[1] = 0",
        "_angle": "acos(greatest(-1, least(1, try_divide(_q, pow(-_p, 1.5D))))) / 3",
        "_high": "2 * sqrt(-_p) * cos(_angle) - _shift",
        "_low": "2 * sqrt(-_p) * cos(_angle + 2 * pi() / 3) - _shift",
        "_middle": "(greatest(0, -_a, -_b) + least(_c, _d, _e)) / 2",
        "_t": f"""CASE WHEN _d = 0 THEN 0
                       WHEN _no_hets THEN _e
                       WHEN _q * _q + _p * _p * _p > 0 THEN {_SINGLE_REAL_ROOT}
                       WHEN _high - _middle < _middle - _low THEN _high
                       ELSE _low END""",
        **_CELL_STEPS,
    }
    outputs = {
        "beta_observed": f"{_SIGN} * IF(_no_hets, ln(try_divide(_odds2, _odds0)) / 2, {_SLOPE})",
        "se_observed": _STANDARD_ERROR,
    }
    return with_derived_columns(counts_df, steps, outputs)


def with_lrt_statistic(fits_df: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``lrt_stat``: twice the log-likelihood ratio of (alpha, beta) against the null model.

    The log ratio is a term linear in the coefficients minus a nonlinear term. The ``legacy``
    statistic doubles only the linear term. It overstates significance, so use it only to compare
    with results published using that formula.
    """
    genotype_freqs = ("(1 - _f) * (1 - _f)", "2 * _f * (1 - _f)", "_f * _f")
    nonlinear_term = " + ".join(
        f"{freq} * log1p(_case_share * expm1(_lift + {dosage} * beta))"
        for dosage, freq in enumerate(genotype_freqs)
    )
    steps = {
        "_f": "pooled_freq",
        "_case_share": f"try_divide(n_cases, {N_TOTAL})",
        "_lift": "alpha - ln(try_divide(n_cases, n_controls))",
        "_stat": (
            "2D * n_cases * (_lift + 2 * freq_cases * beta)"
            f" - {1 if legacy else 2} * {N_TOTAL} * ({nonlinear_term})"
        ),
    }
    return with_derived_columns(
        fits_df, steps, {"lrt_stat": "IF(_stat < 0 OR beta = 0, 0, _stat)"}
    )
