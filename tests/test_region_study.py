"""Test the shuffle cost of a region study that must export the genotypes first."""

from cohortscan.plans.defaults import MYOPIA
from cohortscan.plans.exchange import vcf_region_study
from tests.support import rows_of, work_done


def test_region_study_shuffles_each_call_once(spark, biobank):
    variant_ids = [f"{chrom}_{bp}_A_C" for chrom in (1, 2) for bp in range(10, 35)]
    calls = [
        (sample, variant_id, "het")
        for sample in range(60)
        for variant_id in variant_ids
    ]
    input_dir = biobank(
        genotype_calls=calls, cohort_members=[(MYOPIA[n % 2], n) for n in range(60)]
    )
    with work_done(spark) as metrics:
        actual = rows_of(
            vcf_region_study(spark, input_dir).select("variant_id", "freq_cases")
        )
    assert actual == [(variant_id, 0.5) for variant_id in variant_ids[:25]]
    assert len(calls) <= metrics["shuffled_rows"] < 1.4 * len(calls)
