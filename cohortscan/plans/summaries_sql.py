"""DuckDB reference queries for the expected results of the jobs in ``summaries``."""

from cohortscan.plans.shared_sql import (
    FREQUENCY_FIELDS,
    LATEST_SUMMARIES,
    SUMMARIES,
    HAS_VALID_FREQUENCIES,
    WALD_LOG10P,
    fit_frequencies_sql,
    is_proportion,
    log10p,
)

WALD_SCAN = f"""
    SELECT summary_id, variant_id, status, pooled_freq, beta, se, {WALD_LOG10P} AS log10p
    FROM {fit_frequencies_sql(SUMMARIES)}
"""

LRT_SCAN = f"""
    SELECT summary_id, variant_id, beta, se, if(gain < 0, 0, 2 * gain) AS lrt_stat,
           {log10p("2 * gain")} AS log10p
    FROM {fit_frequencies_sql(SUMMARIES)}
"""

LRT_SCAN_COMPAT = f"""
    SELECT summary_id, variant_id, beta, se,
           if(gain + linear_gain < 0, 0, gain + linear_gain) AS lrt_stat,
           {log10p("gain + linear_gain")} AS log10p
    FROM {fit_frequencies_sql(SUMMARIES)}
"""

FIRTH_SCAN = f"""
    SELECT summary_id, variant_id, beta, se, {WALD_LOG10P} AS log10p_wald,
           {log10p("2 * gain")} AS log10p_lrt
    FROM {fit_frequencies_sql(SUMMARIES, firth="true")}
"""

STANDARDIZED_EFFECTS = f"""
    SELECT summary_id, variant_id, beta * sqrt(h1 / people) AS std_beta,
           se * sqrt(h1 / people) AS std_se, {WALD_LOG10P} AS log10p
    FROM {fit_frequencies_sql(SUMMARIES)}
"""

RECOVERED_CONTROLS = f"""(
    SELECT summary_id, variant_id, freq_cases, n_cases, n_controls,
           s.freq_controls IS NULL AS was_missing,
           CASE WHEN n_cases > 0 AND n_controls > 0 AND {is_proportion("freq_cases")}
                     AND {is_proportion("freq_pooled")} AND implied BETWEEN -1e-12 AND 1 + 1e-12
                THEN CASE WHEN implied <= 1e-12 THEN 0 WHEN implied >= 1 - 1e-12 THEN 1
                          ELSE implied END
           END AS freq_controls
    FROM (
        SELECT *, ((n_cases + n_controls) * freq_pooled - n_cases * freq_cases) / n_controls
               AS implied
        FROM {SUMMARIES} WHERE freq_pooled IS NOT NULL
    ) s
)"""

POOLED_SUMMARY_SCAN = f"""
    SELECT summary_id, variant_id, freq_controls, beta, se, {WALD_LOG10P} AS log10p
    FROM {fit_frequencies_sql(RECOVERED_CONTROLS)} WHERE was_missing
"""

SIGNIFICANCE_SCORES = f"""
    SELECT summary_id, variant_id, chi2, {log10p("chi2")} AS log10p,
           {log10p("chi2", cap="'inf'::DOUBLE")} AS log10p_uncapped
    FROM (
        SELECT *, n_cases + n_controls AS n,
               (n_cases * freq_cases + n_controls * freq_controls) / n AS f,
               CASE WHEN {HAS_VALID_FREQUENCIES} AND f > 0 AND f < 1 THEN
                    2 * n_cases * n_controls * (freq_cases - freq_controls) ** 2 / (n * f * (1 - f))
               END AS chi2
        FROM {SUMMARIES}
    )
"""

_ORIENTED_FREQUENCIES = ", ".join(
    f"""CASE WHEN is_valid AND {is_proportion(name)} THEN if(flips, 1 - {name}, {name}) END
        AS {name}"""
    for name in ("freq_cases", "freq_controls", "freq_pooled")
)

ALLELE_HARMONIZATION = f"""
    WITH spelled AS (
        SELECT *,
               regexp_replace(translate(variant_id, 'abcdefghijklmnopqrstuvwxyz',
                                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '^CHR', '') AS id,
               string_split(id, '_') AS p, len(p) = 4 AND NOT list_contains(p, '') AS is_valid,
               CASE WHEN is_valid AND len(p[3]) = 1 AND len(p[4]) = 1
                    THEN concat_ws('_', p[1], p[2], p[4], p[3]) END AS turned
        FROM {LATEST_SUMMARIES}
    ), votes AS (
        SELECT id, count(*) AS n FROM spelled GROUP BY id
    ), decided AS (
        SELECT s.*, coalesce(other.n > own.n OR other.n = own.n AND p[4] < p[3], false) AS flips
        FROM spelled s JOIN votes own USING (id) LEFT JOIN votes other ON other.id = turned
    )
    SELECT summary_id, if(is_valid, if(flips, 'flipped', 'kept'), 'bad_id') AS status,
           CASE WHEN is_valid THEN if(flips, turned, id) END AS harmonized_id,
           {_ORIENTED_FREQUENCIES}
    FROM decided
"""


def _meta_analysis_sql(summaries_sql: str) -> str:
    return f"""
        WITH sites AS (
            SELECT trait, variant_id, beta, 1 / se ** 2 AS w,
                   sum(w * beta) OVER same / sum(w) OVER same AS meta_beta
            FROM {fit_frequencies_sql(summaries_sql)} WHERE status = 'ok'
            WINDOW same AS (PARTITION BY trait, variant_id)
        ), combined AS (
            SELECT trait, variant_id, count(*) AS n_sites, any_value(meta_beta) AS meta_beta,
                   1 / sqrt(sum(w)) AS meta_se, sum(w * (beta - meta_beta) ** 2) AS q_stat
            FROM sites GROUP BY trait, variant_id
        )
        SELECT *,
               CASE WHEN n_sites > 1 THEN if(q_stat > n_sites - 1, 1 - (n_sites - 1) / q_stat, 0)
               END AS i2,
               {log10p("(meta_beta / meta_se) ** 2")} AS log10p
        FROM combined
    """


META_ANALYSIS = _meta_analysis_sql(LATEST_SUMMARIES)

HARMONIZED_META_ANALYSIS = _meta_analysis_sql(f"""(
    SELECT trait, site, harmonized_id AS variant_id, h.freq_cases, s.n_cases, s.n_controls,
           coalesce(h.freq_controls, if(status = 'flipped', 1 - r.freq_controls, r.freq_controls))
           AS freq_controls
    FROM ({ALLELE_HARMONIZATION}) h
    JOIN {SUMMARIES} s USING (summary_id) LEFT JOIN {RECOVERED_CONTROLS} r USING (summary_id)
    WHERE status != 'bad_id'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trait, site, harmonized_id ORDER BY reported_at DESC, summary_id DESC)
)""")

_SCENARIOS = f"""(
    SELECT trait, site, case_factor, control_factor, freq_cases, freq_controls,
           n_cases * case_factor AS n_cases, n_controls * control_factor AS n_controls
    FROM (
        SELECT *, unnest([1, 1, 2, 10]) AS case_factor, unnest([1, 4, 2, 10]) AS control_factor
        FROM {LATEST_SUMMARIES} WHERE {HAS_VALID_FREQUENCIES}
    )
)"""

SAMPLE_SIZE_PROJECTION = f"""
    SELECT trait, site, case_factor, control_factor, count(beta) AS n_tested,
           count(*) FILTER ((beta / se) ** 2 > 29.7167855) AS n_significant
    FROM {fit_frequencies_sql(_SCENARIOS)} GROUP BY ALL
"""

RESULTS_CSV_EXPORT = f"""
    SELECT trait, site, {FREQUENCY_FIELDS}, beta::FLOAT AS beta, se::FLOAT AS se,
           ({WALD_LOG10P})::FLOAT AS log10p
    FROM {fit_frequencies_sql(LATEST_SUMMARIES)} WHERE status != 'invalid'
"""
