"""DuckDB reference queries that define the expected results of the jobs in ``exchange``."""

from cohortscan.operators.genes import CODING
from cohortscan.plans.defaults import MYOPIA
from cohortscan.plans.shared_sql import CALLS, arms, frequencies, results

VCF_ROUND_TRIP = f"""
    SELECT sample_id, variant_id, array_to_string(parts[:-4], '_') AS chrom,
           try_cast(parts[-3] AS BIGINT) AS bp, parts[-2] AS ref_allele, parts[-1] AS alt_allele,
           if(max(dosage) = 2, '1/1', '0/1') AS genotype, max(read_depth) AS read_depth,
           max(quality) AS quality
    FROM (SELECT *, string_split(variant_id, '_') AS parts FROM {CALLS})
    WHERE len(parts) >= 4 AND regexp_full_match(chrom, '[A-Za-z0-9_]+')
          AND regexp_full_match(parts[-3], '[1-9][0-9]{{0,8}}')
          AND regexp_full_match(ref_allele, '[ACGTN]+')
          AND regexp_full_match(alt_allele, '[ACGTN]+')
    GROUP BY sample_id, variant_id, parts
"""

_ON_CHROMOSOME_1 = f"""(
    SELECT *, if(genotype = '1/1', 2, 1) AS dosage FROM ({VCF_ROUND_TRIP}) WHERE chrom = '1'
)"""

VCF_REGION_STUDY = results(frequencies(arms(MYOPIA), _ON_CHROMOSOME_1))

PLINK_ROUND_TRIP = f"""
    SELECT sample_id, variant_id, chrom, bp, ref_allele, alt_allele,
           if(genotype = '1/1', 'hom', 'het') AS type
    FROM ({VCF_ROUND_TRIP}) WHERE variant_id IN (SELECT a_id FROM marker_panel)
"""

CONSENTING_CALLS = """
    SELECT * EXCLUDE (called_at) FROM genotype_calls
    WHERE sample_id NOT IN (SELECT sample_id FROM participants WHERE withdrawn_at IS NOT NULL)
"""

CODING_CALLS = f"""
    SELECT * EXCLUDE (called_at) FROM genotype_calls
    WHERE a_id IN (SELECT a_id FROM variant_annotations WHERE consequence IN {CODING})
"""
