"""DuckDB reference queries that define the expected results of the ``warehouse`` jobs."""

from cohortscan.plans.defaults import MYOPIA
from cohortscan.plans.shared_sql import CALLS, arms, frequencies

GENOTYPE_INGEST = """
    SELECT outcome, if(outcome = 'loaded', split_part(a_id, '_', 1), '') AS chrom,
           count(*) AS n_calls, count(DISTINCT sample_id) AS n_samples,
           count(DISTINCT a_id) AS n_variants,
           count(*) + count(*) FILTER (type = 'hom') AS n_alleles,
           count(*) - count(*) FILTER (type IN ('hom', 'het')) AS n_odd_type
    FROM (
        SELECT *, string_split(a_id, '_') AS parts,
               CASE WHEN a_id IS NULL THEN 'no_variant'
                    WHEN len(parts) = 4 AND NOT list_contains(parts, '')
                         AND regexp_full_match(parts[2], '[0-9]{1,12}') THEN 'loaded'
                    ELSE 'bad_variant' END AS outcome
        FROM genotype_calls
    )
    GROUP BY ALL
"""

INCREMENTAL_ALLELE_COUNTS = f"""
    SELECT *, (sum(added_cases) OVER so_far)::BIGINT AS total_cases,
           (sum(added_controls) OVER so_far)::BIGINT AS total_controls
    FROM (
        SELECT year(utc) || 'Q' || quarter(utc) AS release_name, variant_id,
               sum(dosage * is_case::INT)::BIGINT AS added_cases,
               sum(dosage * is_control::INT)::BIGINT AS added_controls
        FROM (SELECT *, make_timestamp(epoch_us(called_at)) AS utc FROM {CALLS})
        JOIN {arms(MYOPIA)} USING (sample_id) GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY variant_id ORDER BY release_name)
"""

LATEST_CALLS_UPSERT = f"""
    SELECT sample_id, variant_id, dosage, quality, run_id FROM {CALLS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sample_id, variant_id
        ORDER BY called_at DESC, run_id DESC, quality DESC NULLS LAST, dosage DESC)
"""

WITHDRAWAL_REFRESH = f"""
    WITH remaining AS (
        SELECT * FROM {arms(MYOPIA)}
        WHERE sample_id NOT IN (SELECT sample_id FROM participants WHERE withdrawn_at IS NOT NULL)
    ), compared AS (
        SELECT variant_id,
               coalesce(fresh.alleles_cases, 0) AS in_cases,
               coalesce(fresh.alleles_controls, 0) AS in_controls,
               (SELECT count(*) FROM remaining WHERE is_case) AS n_cases,
               (SELECT count(*) FROM remaining WHERE is_control) AS n_controls,
               former.freq_cases AS old_freq_cases, former.freq_controls AS old_freq_controls
        FROM {frequencies(arms(MYOPIA))} former
        LEFT JOIN {frequencies("(FROM remaining)", arms_carrying="> 0")} fresh USING (variant_id)
    )
    SELECT variant_id, in_cases / nullif(2 * n_cases, 0) AS freq_cases, n_cases,
           in_controls / nullif(2 * n_controls, 0) AS freq_controls, n_controls,
           old_freq_cases, old_freq_controls, in_cases = 0 OR in_controls = 0 AS dropped
    FROM compared
"""

REFRESH_ALLELE_COUNTS = f"""
    SELECT variant_id, 0::BIGINT AS old_cases, 0::BIGINT AS old_controls,
           alleles_cases AS new_cases, alleles_controls AS new_controls, 'inserted' AS outcome
    FROM {frequencies(arms(MYOPIA), arms_carrying="> 0")}
"""

DELIVERY_AUDIT = """
    SELECT sample_id, run_id, 0::BIGINT AS old_calls, count(*) AS new_calls, 'added' AS outcome
    FROM genotype_calls GROUP BY sample_id, run_id
"""
