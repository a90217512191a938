"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from cohortscan.plans.defaults import INSOMNIA
from cohortscan.plans.shared_sql import (
    LATEST_SUMMARIES,
    WALD_LOG10P,
    arms,
    fit_frequencies_sql,
    frequencies,
    results,
)

STREAM_STUDY = results(frequencies(arms(INSOMNIA)))

STREAM_SUMMARY_SCAN = f"""
    SELECT trait, site, variant_id, summary_id, beta, se, {WALD_LOG10P} AS log10p
    FROM {fit_frequencies_sql(LATEST_SUMMARIES)}
"""

STREAM_CALL_MONITOR = """
    SELECT make_timestamp(epoch_us(called_at))::DATE AS call_day, count(*) AS n_calls,
           count(*) - count(a_id) AS n_unidentified, count(*) FILTER (type = 'hom') AS n_hom,
           count(a_id) - count(a_id) FILTER (type IN ('hom', 'het')) AS n_odd_type,
           count(*) - count(*) FILTER (quality >= 20) AS n_low_quality,
           avg(read_depth) AS mean_depth
    FROM genotype_calls GROUP BY ALL
"""

STREAM_COHORT_SIZES = """
    SELECT cohort_id, count(DISTINCT sample_id) AS n_members, 2 * n_members AS n_alleles,
           count(*) - count(sample_id) AS n_null_ids, count(sample_id) - n_members AS n_repeats
    FROM cohort_members GROUP BY cohort_id
"""
