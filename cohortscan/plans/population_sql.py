"""DuckDB reference queries that define the expected results of the jobs in ``population``."""

from cohortscan.plans.shared_sql import GENOTYPES

RELATED_PAIRS = f"""
    WITH rare AS (
        SELECT *, count(*) OVER (PARTITION BY sample_id) AS n
        FROM (
            FROM {GENOTYPES} WHERE variant_id NOT IN (SELECT a_id FROM marker_panel)
            QUALIFY count(*) OVER (PARTITION BY variant_id) <= 20
        )
    )
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS n_shared, a.n AS n_a,
           b.n AS n_b, 2 * count(*) / (a.n + b.n) AS sharing
    FROM rare a JOIN rare b ON a.variant_id = b.variant_id AND a.sample_id < b.sample_id
    GROUP BY a.sample_id, b.sample_id, a.n, b.n HAVING count(*) >= 3
"""

FAMILY_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([sample_a, sample_b]) AS relative, unnest([sample_b, sample_a]) AS other
        FROM ({RELATED_PAIRS})
    ), reached AS (
        SELECT DISTINCT sample_id, sample_id AS relative FROM genotype_calls
        UNION
        SELECT sample_id, other FROM reached JOIN links USING (relative)
    )
    SELECT sample_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
"""

MARKER_LD = f"""
    WITH carried AS MATERIALIZED (
        SELECT sample_id, variant_id, dosage, chrom, bp
        FROM {GENOTYPES} JOIN participants USING (sample_id) JOIN marker_panel ON a_id = variant_id
    ), markers AS (
        SELECT *, total / n AS mean, sqrt(squares / n - mean * mean) AS spread
        FROM (
            SELECT variant_id, chrom, bp, sum(dosage) AS total, sum(dosage * dosage) AS squares,
                   (SELECT count(*) FROM participants) AS n
            FROM carried GROUP BY variant_id, chrom, bp
        )
        WHERE n * squares > total * total
    ), together AS (
        SELECT a.variant_id AS variant_a, b.variant_id AS variant_b, count(*) AS carriers,
               sum(a.dosage * b.dosage) AS products
        FROM carried a JOIN carried b USING (sample_id, chrom) GROUP BY ALL
    )
    SELECT a.variant_id AS variant_a, b.variant_id AS variant_b, b.bp - a.bp AS distance,
           coalesce(carriers, 0) AS n_both,
           (coalesce(products, 0) / a.n - a.mean * b.mean) / (a.spread * b.spread) AS r
    FROM markers a JOIN markers b USING (chrom)
    LEFT JOIN together t ON t.variant_a = a.variant_id AND t.variant_b = b.variant_id
    WHERE (a.bp, a.variant_id) < (b.bp, b.variant_id) AND b.bp - a.bp <= 500000
"""
