"""DuckDB reference queries that define the expected output of the jobs in ``reports``."""

from cohortscan.plans.shared_sql import GENOTYPES, log10p

RESULTS_CSV_LOAD = r"""
    WITH classified AS (
        SELECT *, string_split(line_text, ',') AS fields,
               CASE WHEN line_text = '' THEN 'blank'
                    WHEN line_text
                         = 'Variant,FreqCases,Ncases,FreqControls,Ncontrols,Beta,SE,log10p'
                         THEN 'header'
                    WHEN len(fields) = 8 AND fields[1] != '' AND list_bool_and([
                         x IN ('', 'NaN')
                         OR regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                            AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
                         FOR x IN fields[2:]]) THEN 'record'
                    ELSE 'malformed' END AS status,
               if(status = 'record', fields, NULL) AS f,
               [try_cast(nullif(x, 'NaN') AS DOUBLE) FOR x IN f] AS numbers,
               [if(regexp_full_match(x, '\d{1,18}'), x, NULL)::BIGINT FOR x IN f] AS sizes
        FROM result_lines
    )
    SELECT file_name, line_id, status, f[1] AS variant_id, numbers[2] AS freq_cases,
           sizes[3] AS n_cases, numbers[4] AS freq_controls, sizes[5] AS n_controls,
           numbers[6] AS beta, numbers[7] AS se, numbers[8] AS log10p
    FROM classified
"""

VARIANTS = f"""(
    SELECT file_name, variant_id, beta, se, log10p
    FROM ({RESULTS_CSV_LOAD}) WHERE log10p IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name, variant_id)
)"""

_LOCATED = f"""(
    SELECT *, split_part(variant_id, '_', 1) AS chrom,
           try_cast(split_part(variant_id, '_', 2) AS BIGINT) AS bp
    FROM {VARIANTS} WHERE regexp_full_match(variant_id, '[^_]*_[0-9]{{1,12}}_[^_]*_[^_]*')
)"""

_RANKED = f"""(
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY log10p DESC) AS score_rank,
           count(*) OVER (PARTITION BY file_name) AS n_tested
    FROM {VARIANTS}
)"""

TOP_HITS = f"""
    SELECT file_name,
           (row_number() OVER (
               PARTITION BY file_name
               ORDER BY log10p DESC, if(se > 0, abs(beta / se), NULL) DESC NULLS LAST, variant_id
           ))::INT AS hit_rank,
           variant_id, log10p, exp(beta) AS odds_ratio,
           CASE WHEN se > 0 THEN exp(beta - 1.959964 * se) END AS ci_low,
           CASE WHEN se > 0 THEN exp(beta + 1.959964 * se) END AS ci_high
    FROM {VARIANTS} QUALIFY hit_rank <= 100
"""

GENOMIC_CONTROL = f"""
    SELECT *, {log10p("chi2_adjusted")} AS log10p_adjusted
    FROM (
        SELECT file_name, variant_id, (beta / se) ** 2 AS chi2,
               median(chi2) OVER (PARTITION BY file_name) / 0.4549364231 AS inflation,
               chi2 / greatest(inflation, 1) AS chi2_adjusted
        FROM {VARIANTS} WHERE beta IS NOT NULL AND se > 0
    )
"""

QQ_TABLE = f"""
    SELECT file_name, score_rank, n_tested, log10p AS observed,
           -log10((score_rank - 5e-1) / n_tested) AS expected
    FROM {_RANKED} WHERE score_rank <= 1000 OR score_rank % 100 = 0 OR score_rank = n_tested
"""

FDR_ADJUSTMENT = f"""
    SELECT file_name, variant_id, log10p,
           greatest(0, max(log10p - log10(n_tested) + log10(score_rank))
                       OVER (PARTITION BY file_name ORDER BY score_rank DESC)) AS log10q,
           greatest(0, log10p - log10(n_tested)) AS log10p_bonferroni,
           pow(10, -log10q) <= 0.05 + 1e-15 AS is_discovery
    FROM {_RANKED}
"""

SIGNIFICANT_LOCI = f"""
    WITH hits AS (
        SELECT *, coalesce(bp - lag(bp) OVER along > 500000, true) AS opens
        FROM {_LOCATED} WHERE log10p > 7.30103
        WINDOW along AS (PARTITION BY file_name, chrom ORDER BY bp)
    ), numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY file_name, chrom ORDER BY bp) AS locus
        FROM hits
    )
    SELECT file_name, chrom, min(bp) AS start_bp, max(bp) AS end_bp, count(*) AS n_hits,
           first(variant_id ORDER BY log10p DESC, bp, variant_id) AS lead_variant,
           max(log10p) AS lead_log10p
    FROM numbered GROUP BY file_name, chrom, locus
"""

HIT_GENES = f"""
    SELECT file_name, variant_id, log10p, gene_id, symbol,
           if(bp BETWEEN start_bp AND end_bp, 0, least(abs(bp - start_bp), abs(bp - end_bp)))
           AS distance,
           count(*) FILTER (distance = 0) OVER (PARTITION BY file_name, variant_id) AS n_overlapping
    FROM {_LOCATED} LEFT JOIN genes USING (chrom) WHERE log10p > 1.3
    QUALIFY 1 = row_number() OVER (PARTITION BY file_name, variant_id ORDER BY distance, gene_id)
"""

REPLICATION_CHECK = f"""
    WITH variants AS {VARIANTS}
    SELECT d.variant_id, d.beta AS beta_discovery, d.log10p AS log10p_discovery,
           r.beta AS beta_replication, r.log10p AS log10p_replication,
           CASE WHEN d.beta + r.beta IS NULL THEN 'untested'
                WHEN r.log10p <= 1.3 THEN 'not_significant'
                WHEN d.beta > 0 AND r.beta > 0 OR d.beta < 0 AND r.beta < 0 THEN 'replicated'
                ELSE 'opposite' END AS verdict
    FROM variants d
    LEFT JOIN variants r ON r.variant_id = d.variant_id AND r.file_name = 'tinnitus_replication.csv'
    WHERE d.file_name = 'tinnitus_discovery.csv' AND d.log10p > 1.3
"""

POLYGENIC_SCORES = f"""
    WITH weights AS (
        FROM {VARIANTS} WHERE log10p > 1.3 AND beta IS NOT NULL
    ), scores AS (
        SELECT file_name, sample_id, count(dosage) AS n_carried,
               coalesce(sum(beta * dosage ORDER BY variant_id), 0) AS score
        FROM (SELECT sample_id, unnest((SELECT list(DISTINCT file_name) FROM weights)) AS file_name
              FROM participants)
        LEFT JOIN ({GENOTYPES} JOIN weights USING (variant_id)) USING (file_name, sample_id)
        GROUP BY file_name, sample_id
    )
    SELECT *, CASE WHEN min(score) OVER study < max(score) OVER study THEN
           (score - avg(score) OVER study) / stddev_pop(score) OVER study END AS z_score
    FROM scores WINDOW study AS (PARTITION BY file_name)
"""

MENDELIAN_RANDOMIZATION = f"""
    WITH fitted AS (FROM {_LOCATED} WHERE beta IS NOT NULL AND se > 0), hits AS (
        SELECT x.file_name AS exposure_file, y.file_name AS outcome_file, x.variant_id, x.chrom,
               x.bp, x.log10p, y.beta / x.beta AS ratio, (x.beta / y.se) ** 2 AS w,
               coalesce(x.bp - lag(x.bp) OVER along > 500000, true) AS opens
        FROM fitted x JOIN fitted y ON x.variant_id = y.variant_id AND x.file_name != y.file_name
        WHERE x.log10p > 7.30103 AND x.beta != 0
        WINDOW along AS (PARTITION BY x.file_name, y.file_name, x.chrom ORDER BY x.bp)
    ), numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY exposure_file, outcome_file, chrom ORDER BY bp)
                  AS locus
        FROM hits
    ), leads AS (
        FROM numbered QUALIFY 1 = row_number() OVER (
            PARTITION BY exposure_file, outcome_file, chrom, locus
            ORDER BY log10p DESC, bp, variant_id)
    ), pairs AS (
        SELECT exposure_file, outcome_file, count(*) AS n_instruments,
               sum(w * ratio) / sum(w) AS effect, 1 / sqrt(sum(w)) AS effect_se,
               list(ratio ORDER BY ratio, w) AS ratios, list(w ORDER BY ratio, w) AS ws
        FROM leads GROUP BY ALL
    )
    SELECT * EXCLUDE (ratios, ws),
           list_sum([ws[i] * (x - effect) ** 2 FOR x, i IN ratios]) AS q_stat,
           [x FOR x, i IN ratios IF 2 * list_sum(ws[:i]) >= list_sum(ws)][1] AS median_effect,
           {log10p("(effect / effect_se) ** 2")} AS log10p
    FROM pairs
"""
