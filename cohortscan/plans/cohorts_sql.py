"""DuckDB reference queries that define the expected results of the jobs in ``cohorts``."""

from cohortscan.plans.shared_sql import CALLS, MEMBERS
from cohortscan.plans.studies_sql import CASE_CONTROL_STUDY

COHORT_EXTRACTION = """
    SELECT *, count(*) OVER (PARTITION BY cohort_id) AS cohort_size
    FROM (
        SELECT CASE lower(trim(smoking, ' '))
                   WHEN 'former' THEN 'ever_smokers' WHEN 'current' THEN 'ever_smokers'
                   WHEN 'never' THEN 'never_smokers' END AS cohort_id,
               sample_id
        FROM participants WHERE withdrawn_at IS NULL
    )
    WHERE cohort_id IS NOT NULL
"""

COHORT_PAIR_AUDIT = f"""
    WITH listed AS (
        SELECT cohort_id, any_value(source_dbs) AS dbs, count(sample_id) AS n,
               list(sample_id) AS ids
        FROM cohorts LEFT JOIN {MEMBERS} USING (cohort_id) GROUP BY cohort_id
    )
    SELECT a.cohort_id AS cohort_a, b.cohort_id AS cohort_b, a.n AS n_a, b.n AS n_b,
           list_count(list_intersect(a.ids, b.ids)) AS n_overlap,
           len(a.dbs) > 0 AND a.dbs IS NOT DISTINCT FROM b.dbs AS same_dbs,
           same_dbs AND a.n > 0 AND b.n > 0 AS runnable
    FROM listed a JOIN listed b ON a.cohort_id < b.cohort_id
"""

COHORT_CALLS = f"""
    SELECT sample_id, run_id, variant_id, dosage
    FROM {CALLS} JOIN {MEMBERS} USING (sample_id) WHERE cohort_id = 'migraine_cases'
"""

COHORT_ALLELE_COUNTS = f"""
    SELECT cohort_id, variant_id, sum(dosage)::BIGINT AS allele_count,
           count(DISTINCT sample_id) AS n_carriers, cohort_size,
           allele_count / (2 * cohort_size) AS freq
    FROM {CALLS}
    JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_id) AS cohort_size FROM {MEMBERS})
        USING (sample_id)
    GROUP BY cohort_id, variant_id, cohort_size
"""

STUDY_FROM_STORED_COUNTS = CASE_CONTROL_STUDY
