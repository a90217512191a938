"""Genotype ingestion and sample QC must not shuffle one row per call."""

import numpy as np

from cohortscan.operators.quality import profile_samples
from cohortscan.plans.warehouse import genotype_ingest
from cohortscan.sources.tables import Biobank
from tests.support import calls_from_dosages, rows_of, work_done

DOSAGES = np.random.default_rng(0).integers(1, 3, (3200, 40))
CALLS = calls_from_dosages(DOSAGES, [f"c{n}_5_A_G" for n in range(40)])


def test_ingest_avoids_shuffle_and_restores_session_config(spark, biobank):
    with work_done(spark) as metrics:
        genotype_ingest(spark, biobank(genotype_calls=CALLS), table="unshuffled")
    assert metrics["shuffled_rows"] == 0
    assert rows_of(
        spark.table("unshuffled").select("sample_id", "a_id", "type")
    ) == sorted(CALLS)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_sample_qc_shuffle_does_not_grow_with_partition_count(
    spark, biobank, scattered, configure
):
    calls_df = Biobank(spark, biobank(genotype_calls=CALLS)).calls()
    shuffled_rows = []
    for n_partitions in (2, 16):
        configure("spark.sql.shuffle.partitions", n_partitions)
        with work_done(spark) as metrics:
            actual = rows_of(profile_samples(calls_df).select("sample_id", "het_share"))
        assert actual == list(enumerate((DOSAGES == 1).mean(1)))
        shuffled_rows.append(metrics["shuffled_rows"])
    assert 0 < shuffled_rows[1] < 1.2 * shuffled_rows[0]
