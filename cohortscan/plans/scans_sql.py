"""DuckDB reference queries that define the expected output of the jobs in ``scans``."""

from cohortscan.plans.defaults import GOUT, MYOPIA
from cohortscan.plans.shared_sql import (
    CALLS,
    MAX_LOG10P,
    FREQUENCY_FIELDS,
    GENOTYPES,
    LATEST_SUMMARIES,
    WALD_LOG10P,
    arms,
    fit_frequencies_sql,
    frequencies,
    is_proportion,
    log10p,
    logistic_mle_sql,
    results,
)

ONE_ARM_VARIANTS = results(
    f"(FROM {frequencies(arms(GOUT), arms_carrying='= 1')} WHERE n_cases > 0 AND n_controls > 0)",
    min_maf="0",
    firth="true",
)

_FREQUENCIES_BY_CODE = f"""(
    WITH known AS (
        FROM participants WHERE diagnoses IS NOT NULL
    ), diagnosed AS (
        SELECT *, count(*) OVER (PARTITION BY code) AS n_cases
        FROM (SELECT DISTINCT sample_id, unnest(diagnoses) AS code FROM known)
        WHERE code IS NOT NULL
    ), overall AS (
        SELECT variant_id, sum(dosage) AS total, (SELECT count(*) FROM known) AS n
        FROM {CALLS} JOIN known USING (sample_id) GROUP BY variant_id
    )
    SELECT code, variant_id, n_cases, n - n_cases AS n_controls,
           sum(dosage) / (2 * n_cases) AS freq_cases,
           (total - sum(dosage)) / (2 * (n - n_cases)) AS freq_controls
    FROM {CALLS} JOIN diagnosed USING (sample_id) JOIN overall USING (variant_id)
    GROUP BY code, variant_id, n_cases, n, total HAVING sum(dosage) < total
)"""

PHENOME_WIDE_SCAN = f"""
    SELECT code, {FREQUENCY_FIELDS}, beta, se, {WALD_LOG10P} AS log10p FROM {fit_frequencies_sql(_FREQUENCIES_BY_CODE)}
    WHERE (n_cases * freq_cases + n_controls * freq_controls) / people
          BETWEEN 0.001 - 5e-16 AND 0.999 + 5e-16
"""


def _fits_by_sex_sql(sex: str) -> str:
    members = (
        f"(FROM {arms(MYOPIA)} JOIN participants USING (sample_id) WHERE sex = '{sex}')"
    )
    return f"(FROM {fit_frequencies_sql(frequencies(members))} WHERE status = 'ok')"


SEX_STRATIFIED_SCAN = f"""
    SELECT variant_id, f.beta AS beta_female, f.se AS se_female, m.beta AS beta_male,
           m.se AS se_male, (m.beta - f.beta) / sqrt(m.se ** 2 + f.se ** 2) AS z_diff
    FROM {_fits_by_sex_sql("F")} f JOIN {_fits_by_sex_sql("M")} m USING (variant_id)
"""

ANCESTRY_STRATIFIED_SCAN = f"""
    WITH members AS (
        SELECT *, sum(is_case::INT) OVER stratum AS n1, sum(is_control::INT) OVER stratum AS n0
        FROM {arms(MYOPIA, disjoint=True)} JOIN participants USING (sample_id)
        WHERE ancestry IS NOT NULL
        WINDOW stratum AS (PARTITION BY ancestry) QUALIFY n1 > 0 AND n0 > 0
    ), cells AS (
        SELECT variant_id, sum(dosage * is_case::DOUBLE) AS a, 2 * n1 - a AS b,
               sum(dosage * is_control::DOUBLE) AS c, 2 * n0 - c AS d, a + b + c + d AS n
        FROM {GENOTYPES} JOIN members USING (sample_id) GROUP BY variant_id, ancestry, n1, n0
    ), combined AS (
        SELECT variant_id, sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
               sum(a - (a + b) * (a + c) / n) ** 2
               / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))), 0) AS chi2
        FROM cells GROUP BY variant_id
    )
    SELECT *, {log10p("chi2")} AS log10p FROM combined
"""

EXTERNAL_CONTROL_SCAN = results(f"""(
    SELECT variant_id, own.freq_cases, own.n_cases, sum(s.n_controls)::BIGINT AS n_controls,
           sum(s.n_controls * s.freq_controls) / sum(s.n_controls) AS freq_controls
    FROM {frequencies(arms(GOUT), arms_carrying="> 0")} own
    JOIN {LATEST_SUMMARIES} s USING (variant_id)
    WHERE alleles_cases > 0 AND trait = 'gout' AND s.n_controls > 0
          AND {is_proportion("s.freq_controls")}
    GROUP BY ALL
)""")

GENE_BURDEN_SCAN = f"""
    WITH members AS {arms(MYOPIA, disjoint=True)}, rare AS (
        FROM {GENOTYPES} JOIN members USING (sample_id)
        QUALIFY 100 * count(*) OVER (PARTITION BY variant_id) <= (SELECT count(*) FROM members)
    ), counts AS (
        SELECT gene_id, count(DISTINCT variant_id) AS n_variants,
               count(DISTINCT sample_id) FILTER (is_case) AS case_carriers,
               count(DISTINCT sample_id) FILTER (is_control) AS control_carriers,
               (SELECT count(*) FROM members WHERE is_case) AS n1,
               (SELECT count(*) FROM members WHERE is_control) AS n0
        FROM rare JOIN variant_annotations ON a_id = variant_id
        WHERE gene_id IS NOT NULL AND consequence IN ('stop_gained', 'frameshift', 'splice_site')
        GROUP BY gene_id
    ), effects AS (
        SELECT *, case_carriers + 5e-1 AS a, n1 + 1 - a AS b, control_carriers + 5e-1 AS c,
               n0 + 1 - c AS d, ln(a / b) - ln(c / d) AS beta,
               sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS se
        FROM counts
    )
    SELECT gene_id, symbol, n_variants, case_carriers, control_carriers, beta, se, {WALD_LOG10P} AS log10p
    FROM effects LEFT JOIN genes USING (gene_id)
"""

_OBSERVED_MODEL_INPUTS = f"""(
    WITH members AS {arms(MYOPIA, disjoint=True)}, counts AS (
        SELECT variant_id AS id, sum((dosage = 1)::DOUBLE) AS h1, sum((dosage = 2)::DOUBLE) AS h2,
               (SELECT count(*) FROM members) - count(*)::DOUBLE AS h0,
               (SELECT sum(is_case::DOUBLE) FROM members) AS cases,
               sum(dosage * is_case::DOUBLE) AS alleles, 0 AS firth
        FROM {GENOTYPES} JOIN members USING (sample_id) GROUP BY variant_id
    )
    FROM counts
    WHERE alleles > greatest(0, cases - h0) + greatest(0, cases - h0 - h1)
          AND alleles < least(cases, h2) + least(cases, h1 + h2)
)"""

OBSERVED_GENOTYPE_SCAN = f"""
    SELECT variant_id, seen.beta AS beta_observed, seen.se AS se_observed, assumed.beta, assumed.se
    FROM {fit_frequencies_sql(frequencies(arms(MYOPIA, disjoint=True), GENOTYPES), min_maf="0")} assumed
    LEFT JOIN {logistic_mle_sql(_OBSERVED_MODEL_INPUTS)} seen ON seen.id = variant_id
"""

RARE_VARIANT_EXACT_TEST = f"""
    WITH members AS {arms(GOUT, disjoint=True)}, counts AS (
        SELECT variant_id, count(*) FILTER (is_case) AS case_carriers,
               count(*) FILTER (is_control) AS control_carriers, count(*) AS k,
               (SELECT count(*) FROM members WHERE is_case) AS n1,
               (SELECT count(*) FROM members WHERE is_control) AS n0
        FROM {GENOTYPES} JOIN members USING (sample_id) GROUP BY variant_id
    ), outcomes AS (
        SELECT *, -lgamma(x + 1) - lgamma(n1 - x + 1) - lgamma(k - x + 1) - lgamma(n0 - k + x + 1)
               AS log_weight, exp(log_weight - max(log_weight) OVER (PARTITION BY variant_id)) AS w
        FROM (
            SELECT *, unnest(generate_series(greatest(0, k - n0), least(k, n1))) AS x
            FROM counts WHERE 100 * k <= n1 + n0
        )
    ), tails AS (
        SELECT variant_id, case_carriers, control_carriers, sum(w * x) / sum(w) AS expected_cases,
               2 * least(sum(w) FILTER (x <= case_carriers), sum(w) FILTER (x >= case_carriers))
               / sum(w) AS p
        FROM outcomes GROUP BY variant_id, case_carriers, control_carriers
    )
    SELECT * EXCLUDE (p), least(-log10(greatest(least(p, 1), 5e-324)), {MAX_LOG10P}) AS log10p FROM tails
"""
