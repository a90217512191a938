"""DuckDB reference queries for the expected results of the jobs in ``stages``."""

from cohortscan.plans.cohorts_sql import COHORT_ALLELE_COUNTS, COHORT_EXTRACTION
from cohortscan.plans.defaults import MYOPIA
from cohortscan.plans.reports_sql import RESULTS_CSV_LOAD
from cohortscan.plans.shared_sql import (
    AUTOSOME,
    CALLS,
    FREQUENCY_FIELDS,
    MEMBERS,
    arms,
    fit_frequencies_sql,
    frequencies,
    results,
)
from cohortscan.plans.summaries_sql import RECOVERED_CONTROLS

_STUDY = frequencies(arms(MYOPIA))

GENOTYPE_SCAN = "SELECT sample_id, a_id, type FROM genotype_calls"

IDENTIFIED_CALLS = f"{GENOTYPE_SCAN} WHERE a_id IS NOT NULL"

CALL_DOSAGES = f"SELECT sample_id, variant_id, dosage FROM {CALLS}"

COHORT_IDS = (
    f"SELECT sample_id FROM ({COHORT_EXTRACTION}) WHERE cohort_id = 'ever_smokers'"
)

COHORT_SIZES = f"""
    SELECT cohort_id, count(sample_id) AS cohort_size, 2 * count(sample_id) AS n_alleles
    FROM {MEMBERS} FULL JOIN cohorts USING (cohort_id) GROUP BY ALL
"""

COHORT_AUDIT = f"""
    SELECT (SELECT cohort_name FROM cohorts WHERE cohort_id = '{MYOPIA.cases}') || ' vs ' ||
           (SELECT cohort_name FROM cohorts WHERE cohort_id = '{MYOPIA.controls}') AS title,
           count(*) FILTER (is_case) AS n_cases, count(*) FILTER (is_control) AS n_controls,
           count(*) FILTER (is_case AND is_control) AS n_overlap
    FROM {arms(MYOPIA)}
"""

ALLELE_COUNTS = (
    f"SELECT cohort_id, variant_id, allele_count FROM ({COHORT_ALLELE_COUNTS})"
)

PAIRED_ALLELE_COUNTS = (
    f"SELECT variant_id, alleles_cases, alleles_controls FROM {_STUDY}"
)

POOLED_FREQUENCY = (
    f"SELECT {FREQUENCY_FIELDS}, pooled_freq FROM {fit_frequencies_sql(_STUDY)}"
)

CONTROL_FREQUENCY = (
    f"SELECT summary_id, variant_id, freq_controls FROM {RECOVERED_CONTROLS}"
)

MAF_GATE = f"""
    SELECT variant_id, pooled_freq, if(passes, 'ok', status) AS status FROM {fit_frequencies_sql(_STUDY)}
"""

EFFECT_SIZES = f"SELECT {FREQUENCY_FIELDS}, status, alpha, beta, se FROM {fit_frequencies_sql(_STUDY)}"

RESULT_COLUMNS = results(_STUDY)

RESULTS_AS_PARTS = f"""
    SELECT {FREQUENCY_FIELDS}, beta::FLOAT AS beta, se::FLOAT AS se, log10p::FLOAT AS log10p
    FROM ({RESULT_COLUMNS})
"""

RESULTS_AS_FILE = RESULTS_AS_PARTS

RESULT_RECORDS = (
    f"SELECT * EXCLUDE (status) FROM ({RESULTS_CSV_LOAD}) WHERE status = 'record'"
)

TESTED_VARIANTS = f"{RESULT_RECORDS} AND log10p IS NOT NULL"

SIGNIFICANT_VARIANTS = f"{RESULT_RECORDS} AND log10p > 1.3"

AUTOSOMAL_RESULTS = f"""
    SELECT file_name, line_id, variant_id, split_part(variant_id, '_', 1)::INT AS chrom,
           split_part(variant_id, '_', 2)::BIGINT AS bp, log10p
    FROM ({TESTED_VARIANTS})
    WHERE regexp_full_match(variant_id, '{AUTOSOME}_[0-9]{{1,12}}_[^_]*_[^_]*')
"""

GENOME_ORDER = f"""
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY chrom, bp, variant_id, line_id)
           AS genome_rank
    FROM ({AUTOSOMAL_RESULTS})
"""
