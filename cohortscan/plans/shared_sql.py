"""Pieces of DuckDB SQL that the other ``*_sql`` modules share.

They use other methods than the jobs do (iteration for the fit, series for the tail), so that
agreement between the two means something.
"""

from cohortscan.operators.cohorts import CohortPair


def is_proportion(column: str) -> str:
    """Whether a column lies in [0, 1]. NaN is tested apart, as Parquet's statistics omit it."""
    return f"isfinite({column}) AND {column} BETWEEN 0 AND 1"


MAX_LOG10P = "323.3062153::DOUBLE"
FREQUENCY_FIELDS = "variant_id, freq_cases, n_cases, freq_controls, n_controls"
HAS_VALID_FREQUENCIES = f"""n_cases > 0 AND n_controls > 0
    AND {is_proportion("freq_cases")} AND {is_proportion("freq_controls")}"""
AUTOSOME = "([1-9]|1[0-9]|2[0-2])"

CALLS = """(
    SELECT *, a_id AS variant_id, CASE WHEN type = 'hom' THEN 2 ELSE 1 END AS dosage
    FROM genotype_calls WHERE a_id IS NOT NULL
)"""

GENOTYPES = (
    f"(SELECT sample_id, variant_id, max(dosage) AS dosage FROM {CALLS} GROUP BY ALL)"
)

MEMBERS = "(SELECT DISTINCT cohort_id, sample_id FROM cohort_members WHERE sample_id IS NOT NULL)"

SUMMARIES = "(SELECT DISTINCT * FROM freq_summaries)"

LATEST_SUMMARIES = """(
    SELECT * FROM freq_summaries
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trait, site, variant_id ORDER BY reported_at DESC, summary_id DESC)
)"""


def arms(cohorts: CohortPair, disjoint: bool = False) -> str:
    """The members of two cohorts, with ``is_case`` and ``is_control``."""
    return f"""(
        SELECT sample_id, bool_or(cohort_id = '{cohorts.cases}') AS is_case,
               bool_or(cohort_id = '{cohorts.controls}') AS is_control
        FROM {MEMBERS} GROUP BY sample_id
        HAVING is_case {'!=' if disjoint else 'OR'} is_control
    )"""


def frequencies(members: str, dosages: str = CALLS, arms_carrying: str = "= 2") -> str:
    """The allele counts and frequencies of ``members``, for variants that so many arms carry."""
    return f"""(
        WITH members AS {members}
        SELECT *, alleles_cases / nullif(2 * n_cases, 0) AS freq_cases,
               alleles_controls / nullif(2 * n_controls, 0) AS freq_controls
        FROM (
            SELECT variant_id,
                   sum(dosage * is_case::INT)::BIGINT AS alleles_cases,
                   sum(dosage * is_control::INT)::BIGINT AS alleles_controls,
                   (SELECT count(*) FROM members WHERE is_case) AS n_cases,
                   (SELECT count(*) FROM members WHERE is_control) AS n_controls
            FROM {dosages} JOIN members USING (sample_id) GROUP BY variant_id
        )
        WHERE sign(alleles_cases) + sign(alleles_controls) {arms_carrying}
    )"""


def log10p(statistic: str, cap: str = MAX_LOG10P) -> str:
    """The score of a one-degree chi-square, by Abramowitz and Stegun 7.1.6 and 7.1.14."""
    x = f"({statistic})"
    z = f"sqrt(({statistic}) / 2)"
    series = f"list_reduce(range(40, 0, -1)::DOUBLE[], lambda t, k: 1 + t * {x} / (2 * k + 1), 1e0)"
    fraction = (
        f"list_reduce(range(60, 0, -1)::DOUBLE[], lambda t, k: {z} + k / 2 / t, {z})"
    )
    return f"""CASE WHEN {x} <= 0 THEN 0
        WHEN {x} < 8 THEN -log10(1 - 2 / sqrt(pi()) * {z} * exp(-{x} / 2) * {series})
        WHEN {x} >= 8 THEN least(({x} / 2 + ln({fraction} * sqrt(pi()))) / ln(10), {cap}) END"""


WALD_LOG10P = log10p("(beta / se) ** 2")


def logistic_mle_sql(problems: str) -> str:
    """``id``, ``alpha``, ``beta`` and ``se`` of each logistic problem whose iteration converges.

    A problem has ``h0``, ``h1`` and ``h2`` people of each dosage, of whom ``cases`` are cases with
    ``alleles`` ALT alleles. Where ``firth`` is 1, each genotype gains its leverage in people, half
    of them cases.
    """
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT id, h0, h1, h2, cases, alleles, firth, 0 AS step, 1e0 AS moved,
                   ln(cases / (h0 + h1 + h2 - cases)) AS alpha, 0e0 AS beta, 0e0 AS se
            FROM {problems}
            UNION ALL
            SELECT id, h0, h1, h2, cases, alleles, firth, step + 1, stride,
                   alpha + da / greatest(1, stride), beta + db / greatest(1, stride),
                   sqrt((w0 + w1 + w2) / det)
            FROM (
                SELECT *,
                       firth * w0 * (w1 + 4 * w2) / det AS l0,
                       firth * w1 * (w0 + w2) / det AS l1,
                       firth * w2 * (w1 + 4 * w0) / det AS l2,
                       l0 / 2 - (h0 + l0) * p0 AS u0,
                       l1 / 2 - (h1 + l1) * p1 AS u1,
                       l2 / 2 - (h2 + l2) * p2 AS u2,
                       (h0 + l0) * s0 AS v0, (h1 + l1) * s1 AS v1, (h2 + l2) * s2 AS v2,
                       cases + u0 + u1 + u2 AS ua, alleles + u1 + 2 * u2 AS ub,
                       v0 * v1 + 4 * v0 * v2 + v1 * v2 AS volume,
                       ((v1 + 4 * v2) * ua - (v1 + 2 * v2) * ub) / volume AS da,
                       ((v0 + v1 + v2) * ub - (v1 + 2 * v2) * ua) / volume AS db,
                       greatest(abs(da), abs(da + db), abs(da + 2 * db)) AS stride
                FROM (
                    SELECT *,
                           1 / (1 + exp(-alpha)) AS p0,
                           1 / (1 + exp(-alpha - beta)) AS p1,
                           1 / (1 + exp(-alpha - 2 * beta)) AS p2,
                           p0 / (1 + exp(alpha)) AS s0,
                           p1 / (1 + exp(alpha + beta)) AS s1,
                           p2 / (1 + exp(alpha + 2 * beta)) AS s2,
                           h0 * s0 AS w0, h1 * s1 AS w1, h2 * s2 AS w2,
                           w0 * w1 + 4 * w0 * w2 + w1 * w2 AS det
                    FROM walk WHERE moved > 1e-9 AND abs(beta) < 30 AND step < 1000
                )
            )
        )
        SELECT id, alpha, beta, se FROM walk WHERE moved <= 1e-9
    )"""


def fit_frequencies_sql(
    source: str, min_maf: str = "0.001", firth: str = "false"
) -> str:
    """A frequency table with ``pooled_freq``, ``status``, ``alpha``, ``beta`` and ``se``.

    ``gain`` is the log-likelihood gained over the flat model, and ``linear_gain`` its linear term.
    """
    problems = """(
        SELECT DISTINCT id, h0, h1, h2, n_cases::DOUBLE AS cases, 2 * cases * freq_cases AS alleles,
               penalised::INT AS firth
        FROM gated
        WHERE passes AND h1 > 0 AND (penalised OR
            alleles - 1e-9 > greatest(0, cases - h0) + greatest(0, cases - h0 - h1)
            AND alleles + 1e-9 < least(cases, h2) + least(cases, h1 + h2))
    )"""
    return f"""(
        WITH gated AS MATERIALIZED (
            SELECT *, {firth} AS penalised, n_cases + n_controls AS people,
                   CASE WHEN {HAS_VALID_FREQUENCIES}
                        THEN (n_cases * freq_cases + n_controls * freq_controls) / people
                   END AS pooled_freq,
                   least(pooled_freq, 1 - pooled_freq) + 5e-16 >= {min_maf} AS passes,
                   concat_ws(' ', n_cases, n_controls, freq_cases, freq_controls, penalised, passes)
                   AS id,
                   people * (1 - pooled_freq) ** 2 AS h0,
                   people * 2 * pooled_freq * (1 - pooled_freq) AS h1,
                   people * pooled_freq ** 2 AS h2
            FROM {source}
        )
        SELECT *,
               CASE WHEN pooled_freq IS NULL THEN 'invalid' WHEN NOT passes THEN 'below_maf'
                    WHEN beta IS NULL THEN 'separated' ELSE 'ok' END AS status,
               CASE WHEN beta IS NOT NULL THEN
                    n_cases * (alpha - ln(n_cases / n_controls) + 2 * freq_cases * beta)
               END AS linear_gain,
               CASE WHEN abs(beta) < 1e-12 THEN 0 WHEN beta IS NOT NULL THEN linear_gain
                    - h0 * ln((1 + exp(alpha)) * n_controls / people)
                    - h1 * ln((1 + exp(alpha + beta)) * n_controls / people)
                    - h2 * ln((1 + exp(alpha + 2 * beta)) * n_controls / people)
               END AS gain
        FROM gated LEFT JOIN {logistic_mle_sql(problems)} USING (id)
    )"""


def results(
    source: str, min_maf: str = "0.001", firth: str = "false", score: str = WALD_LOG10P
) -> str:
    """A whole query for the eight result columns of a frequency table."""
    return f"""
        SELECT {FREQUENCY_FIELDS}, beta, se, {score} AS log10p FROM {fit_frequencies_sql(source, min_maf, firth)}
    """
