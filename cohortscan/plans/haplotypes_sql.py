"""DuckDB reference queries that define the expected results of the jobs in ``haplotypes``."""

from cohortscan.plans.shared_sql import AUTOSOME, CALLS, GENOTYPES

SHARED_SEGMENTS = f"""
    WITH markers AS (
        SELECT a_id AS variant_id, chrom, bp,
               row_number() OVER (PARTITION BY chrom ORDER BY bp, a_id) AS place
        FROM marker_panel WHERE regexp_full_match(chrom, '{AUTOSOME}')
    ), genomes AS (
        SELECT sample_id, chrom, string_agg(coalesce(dosage, 0), '' ORDER BY place) AS dosages
        FROM (FROM (SELECT DISTINCT sample_id FROM {CALLS}), markers)
        LEFT JOIN {GENOTYPES} USING (sample_id, variant_id) GROUP BY ALL
    ), stretches AS (
        SELECT chrom, a.place, a.variant_id AS first_variant, a.bp AS start_bp, b.bp AS end_bp,
               b.place + 1 - a.place AS n_markers
        FROM markers a JOIN markers b USING (chrom) WHERE n_markers >= 20
    ), spelled AS (
        SELECT * REPLACE (substring(dosages, place, n_markers) AS dosages)
        FROM genomes JOIN stretches USING (chrom)
    ), sharers AS (
        SELECT chrom, place, dosages, count(*) - 1 AS n_partners, min(sample_id, 2) AS lowest
        FROM spelled GROUP BY ALL HAVING n_partners > 0
    )
    SELECT sample_id, chrom, first_variant, start_bp, end_bp, n_markers, n_partners,
           if(sample_id = lowest[1], lowest[2], lowest[1]) AS partner_id
    FROM spelled JOIN sharers USING (chrom, place, dosages)
    QUALIFY n_markers = max(n_markers) OVER (PARTITION BY sample_id, chrom, place)
        AND n_markers = max(n_markers) OVER (PARTITION BY sample_id, chrom, place + n_markers)
"""
