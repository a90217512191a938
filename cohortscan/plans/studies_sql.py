"""DuckDB reference queries for the expected results of the jobs in ``studies``."""

from cohortscan.plans.defaults import GOUT, MIGRAINE, MYOPIA
from cohortscan.plans.shared_sql import (
    AUTOSOME,
    CALLS,
    FREQUENCY_FIELDS,
    MEMBERS,
    arms,
    fit_frequencies_sql,
    frequencies,
    log10p,
    results,
)

ALLELE_FREQUENCIES = f"SELECT {FREQUENCY_FIELDS} FROM {frequencies(arms(MYOPIA))}"

CASE_CONTROL_STUDY = results(frequencies(arms(MYOPIA)))

CASE_CONTROL_STUDY_FIRTH = results(frequencies(arms(GOUT)), firth="true")

CASE_CONTROL_STUDY_LRT_COMPAT = results(
    frequencies(arms(MYOPIA)), min_maf="0", score=log10p("gain + linear_gain")
)

# Candidate plot rows before downsampling. A report randomly samples the non-significant rows.
PLOTTABLE_RESULTS = f"""
    SELECT variant_id, split_part(variant_id, '_', 1)::INT AS chrom,
           split_part(variant_id, '_', 2)::BIGINT AS bp, beta, se, log10p
    FROM ({results(frequencies(arms(MYOPIA)), min_maf="0")})
    WHERE beta IS NOT NULL AND regexp_full_match(variant_id, '{AUTOSOME}_[0-9]{{1,12}}_[^_]*_[^_]*')
"""

RESUMABLE_STUDY = f"""
    SELECT split_part(variant_id, '_', 1) AS chrom, * FROM ({results(frequencies(arms(MIGRAINE)))})
"""

QC_FILTERED_STUDY = results(
    frequencies(
        f"""(SELECT * FROM {arms(MYOPIA, disjoint=True)} JOIN participants USING (sample_id)
             WHERE withdrawn_at IS NULL)""",
        f"""(SELECT sample_id, variant_id, max(dosage) AS dosage FROM {CALLS}
             WHERE read_depth >= 10 AND quality >= 20 GROUP BY ALL)""",
    )
)

_VALIDATED_REQUESTS = f"""(
    SELECT r.*,
           (SELECT count(*) FROM {MEMBERS} m WHERE m.cohort_id = case_cohort) AS n_cases,
           (SELECT count(*) FROM {MEMBERS} m WHERE m.cohort_id = control_cohort) AS n_controls,
           CASE WHEN test NOT IN ('wald', 'lrt') THEN 'bad_test'
                WHEN isnan(min_maf) OR min_maf < 0 OR min_maf > 0.5 THEN 'bad_min_maf'
                WHEN geno_tb != 'genotype_calls' THEN 'unknown_table'
                WHEN a.cohort_id IS NULL OR b.cohort_id IS NULL THEN 'unknown_cohort'
                WHEN len(a.source_dbs) = 0 OR a.source_dbs IS DISTINCT FROM b.source_dbs
                     THEN 'different_databases'
                WHEN a.cohort_id NOT IN (SELECT cohort_id FROM {MEMBERS})
                     OR b.cohort_id NOT IN (SELECT cohort_id FROM {MEMBERS}) THEN 'empty_cohort'
                ELSE 'ok' END AS verdict
    FROM (
        SELECT request_id, case_cohort, control_cohort,
               coalesce(geno_tb, 'genotype_calls') AS geno_tb, coalesce(min_maf, 0.001) AS min_maf,
               coalesce(firth, false) AS firth, coalesce(test, 'wald') AS test
        FROM study_requests
    ) r
    LEFT JOIN cohorts a ON a.cohort_id = case_cohort
    LEFT JOIN cohorts b ON b.cohort_id = control_cohort
)"""

STUDY_REQUEST_VALIDATION = (
    f"SELECT * EXCLUDE (case_cohort, control_cohort) FROM {_VALIDATED_REQUESTS}"
)

_REQUESTED_FREQUENCIES = f"""(
    WITH counts AS (
        SELECT cohort_id, variant_id, sum(dosage)::BIGINT AS alleles
        FROM {CALLS} JOIN {MEMBERS} USING (sample_id) GROUP BY ALL
    )
    SELECT r.*, a.variant_id, a.alleles / (2 * n_cases) AS freq_cases,
           b.alleles / (2 * n_controls) AS freq_controls
    FROM {_VALIDATED_REQUESTS} r
    JOIN counts a ON a.cohort_id = case_cohort
    JOIN counts b ON b.cohort_id = control_cohort AND b.variant_id = a.variant_id
    WHERE verdict = 'ok'
)"""

REQUESTED_STUDIES = f"""
    SELECT request_id, {FREQUENCY_FIELDS}, beta, se,
           {log10p("if(test = 'lrt', 2 * gain, (beta / se) ** 2)")} AS log10p
    FROM {fit_frequencies_sql(_REQUESTED_FREQUENCIES, "min_maf", "firth")}
"""
