"""DuckDB reference queries that define the expected results of the jobs in ``quality``."""

from cohortscan.plans.defaults import MYOPIA
from cohortscan.plans.shared_sql import (
    AUTOSOME,
    CALLS,
    MAX_LOG10P,
    GENOTYPES,
    MEMBERS,
    arms,
    log10p,
)

VARIANT_LOCI = f"""
    WITH loci AS (
        SELECT variant_id, p[1] AS chrom, p[2]::BIGINT AS bp, p[3] AS ref_allele,
               p[4] AS alt_allele,
               CASE WHEN regexp_full_match(chrom, '{AUTOSOME}') THEN chrom::INT END AS chrom_number
        FROM (
            SELECT DISTINCT variant_id, string_split(variant_id, '_') AS parts,
                   CASE WHEN len(parts) = 4 AND regexp_full_match(parts[2], '[0-9]{{1,12}}')
                        THEN parts END AS p
            FROM {CALLS}
        )
    )
    SELECT *, CASE WHEN chrom_number IS NOT NULL THEN
           row_number() OVER (ORDER BY chrom_number NULLS LAST, bp, variant_id) END AS genome_rank
    FROM loci
"""

VARIANT_QC = f"""
    WITH counts AS (
        SELECT variant_id, count(DISTINCT sample_id) AS carriers,
               count(DISTINCT sample_id) FILTER (dosage = 2) AS n_hom,
               (SELECT count(DISTINCT sample_id) FROM genotype_calls) AS n,
               count(*) AS n_calls, avg(read_depth) AS mean_depth,
               avg((coalesce(quality, 0) < 20)::INT) AS low_quality_share
        FROM {CALLS} GROUP BY variant_id
    )
    SELECT variant_id, n - carriers AS n_ref, carriers - n_hom AS n_het, n_hom,
           (carriers + n_hom) / (2 * n) AS alt_freq,
           1 - n_het / nullif(2 * n * alt_freq * (1 - alt_freq), 0) AS inbreeding,
           n_calls, mean_depth, low_quality_share
    FROM counts
"""

HARDY_WEINBERG_EXACT = f"""
    WITH members AS (
        FROM {MEMBERS} WHERE cohort_id = '{MYOPIA.controls}'
    ), counts AS (
        SELECT variant_id, (SELECT count(*) FROM members) - count(*) AS n_ref,
               count(*) FILTER (dosage = 1) AS n_het, count(*) FILTER (dosage = 2) AS n_hom
        FROM {GENOTYPES} JOIN members USING (sample_id)
        WHERE regexp_matches(variant_id, '^{AUTOSOME}_') GROUP BY variant_id
    ), triples AS (
        SELECT *, -2 * shift * ln(2) - lgamma(n_ref + shift + 1) - lgamma(n_het - 2 * shift + 1)
                  - lgamma(n_hom + shift + 1) AS weight,
               max(weight) FILTER (shift = 0) OVER same AS seen, max(weight) OVER same AS top
        FROM (
            SELECT *, unnest(generate_series(-least(n_ref, n_hom), n_het // 2)) AS shift FROM counts
        )
        WINDOW same AS (PARTITION BY variant_id)
    )
    SELECT variant_id, n_ref, n_het, n_hom,
           least((top - seen + ln(sum(exp(weight - top)))
                  - ln(sum(exp(least(weight - seen, 1))) FILTER (weight <= seen + 1e-7))) / ln(10),
                 {MAX_LOG10P}) AS log10p
    FROM triples GROUP BY variant_id, n_ref, n_het, n_hom, seen, top
"""

SAMPLE_QC = f"""
    WITH variants AS (
        SELECT *, count(*) OVER (PARTITION BY variant_id) AS carriers,
               regexp_extract(variant_id, '^[^_]*_[^_]*_([ACGT]_[ACGT])$', 1) AS change
        FROM {GENOTYPES}
    ), tallies AS (
        SELECT sample_id, count(*) AS n, count(*) FILTER (carriers = 1) AS alone,
               avg(2 - dosage) AS het_share,
               count(*) FILTER (change IN ('A_G', 'G_A', 'C_T', 'T_C')) AS transitions,
               count(*) FILTER (change[1] != change[3]) AS exchanges
        FROM variants GROUP BY sample_id
    ), runs AS (
        SELECT sample_id, count(DISTINCT run_id) AS n_runs, avg(read_depth) AS mean_depth
        FROM genotype_calls GROUP BY sample_id
    )
    SELECT runs.*, coalesce(n, 0) AS n_variants, coalesce(alone, 0) AS n_singletons, het_share,
           transitions / nullif(exchanges - transitions, 0) AS titv,
           coalesce(abs(het_share - avg(het_share) OVER ())
                    > 3 * stddev_pop(het_share) OVER () + 1e-12, false) AS het_outlier
    FROM runs LEFT JOIN tallies USING (sample_id)
"""

SEX_CHECK = f"""
    SELECT sample_id, sex, count(*) FILTER (variant_id[:2] = 'X_') AS n_x,
           count(*) FILTER (variant_id[:2] = 'X_' AND dosage = 1) AS n_x_het,
           count(*) FILTER (variant_id[:2] = 'Y_') AS n_y,
           CASE WHEN n_x >= 3 THEN if(5 * n_x_het <= n_x, 'M', 'F') END AS inferred_sex,
           coalesce(sex || inferred_sex IN ('FM', 'MF'), false) AS mismatch
    FROM participants LEFT JOIN {GENOTYPES} USING (sample_id) GROUP BY sample_id, sex
"""

SEX_CHROMOSOME_FREQUENCIES = f"""
    WITH chromosomes AS (
        SELECT *, (sum(copies * is_case::INT) OVER same)::BIGINT AS copies_cases,
               (sum(copies * is_control::INT) OVER same)::BIGINT AS copies_controls
        FROM (
            SELECT sample_id, is_case, is_control, unnest(['X_', 'Y_']) AS start,
                   unnest(if(sex = 'F', [2, 0], [1, 1])) AS copies
            FROM {arms(MYOPIA)} JOIN participants USING (sample_id) WHERE sex IN ('F', 'M')
        )
        WINDOW same AS (PARTITION BY start)
    )
    SELECT variant_id,
           sum(least(dosage, copies) * is_case::INT)::BIGINT AS alleles_cases, copies_cases,
           alleles_cases / nullif(copies_cases, 0) AS freq_cases,
           sum(least(dosage, copies) * is_control::INT)::BIGINT AS alleles_controls,
           copies_controls,
           alleles_controls / nullif(copies_controls, 0) AS freq_controls
    FROM {GENOTYPES} JOIN chromosomes USING (sample_id)
    WHERE variant_id[:2] = start AND copies > 0 GROUP BY variant_id, copies_cases, copies_controls
"""

REPLICATE_CONCORDANCE = f"""
    WITH runs AS (
        SELECT sample_id, run_id, list(variant_id) AS ids, list(dosage || variant_id) AS genotypes
        FROM (SELECT DISTINCT sample_id, run_id FROM genotype_calls)
        LEFT JOIN (SELECT sample_id, run_id, variant_id, max(dosage) AS dosage FROM {CALLS}
                   GROUP BY ALL) USING (sample_id, run_id)
        GROUP BY ALL
    ), pairs AS (
        SELECT *, lag(run_id) OVER earlier AS previous_run_id, lag(ids) OVER earlier AS old_ids,
               lag(genotypes) OVER earlier AS old_genotypes
        FROM runs WINDOW earlier AS (PARTITION BY sample_id ORDER BY run_id)
    )
    SELECT sample_id, run_id, previous_run_id, list_unique(ids || old_ids)::BIGINT AS n_either,
           list_count(list_intersect(ids, old_ids)) AS n_both,
           list_count(list_intersect(genotypes, old_genotypes)) AS n_same,
           n_same / nullif(n_either, 0) AS concordance
    FROM pairs WHERE previous_run_id IS NOT NULL
"""

CENTRE_EFFECT_SCAN = f"""
    WITH centres AS (
        SELECT centre, count(*) AS n_centre, (sum(count(*)) OVER ())::BIGINT AS n
        FROM participants WHERE centre IS NOT NULL GROUP BY centre
    ), counts AS (
        SELECT centre, variant_id, sum(dosage) AS alleles
        FROM {GENOTYPES} JOIN participants USING (sample_id) WHERE centre IS NOT NULL GROUP BY ALL
    ), compared AS (
        SELECT centre, variant_id, n_centre, total / (2 * n) AS f,
               coalesce(alleles, 0) / (2 * n_centre) AS freq_centre,
               (total - coalesce(alleles, 0)) / (2 * (n - n_centre)) AS freq_others,
               2 * n_centre * (n - n_centre) * (freq_centre - freq_others) ** 2 / (n * f * (1 - f))
               AS chi2
        FROM (SELECT variant_id, sum(alleles) AS total FROM counts GROUP BY variant_id)
        JOIN centres ON n_centre < n AND 500 * least(total, 2 * n - total) >= n
        LEFT JOIN counts USING (centre, variant_id)
    )
    SELECT * EXCLUDE (f), {log10p("chi2")} AS log10p FROM compared
"""
