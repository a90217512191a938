"""Test that larger inputs increase the number of tasks rather than the task size."""

import pytest

from cohortscan.plans.defaults import MYOPIA
from cohortscan.plans.warehouse import refresh_allele_counts
from cohortscan.sources.manifest import FileTotals
from tests.support import rows_of, work_done

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_refresh_task_size_stays_bounded_as_input_grows(
    spark, biobank, tmp_path, configure
):
    configure(MAX_PARTITION_BYTES_KEY, "64k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.sql.shuffle.partitions", 2)
    folder = biobank(cohort_members=[(MYOPIA[0], 1), (MYOPIA[1], 2)])
    task_sizes = []
    for n in (20_000, 160_000):
        source = f"{tmp_path}/calls-{n}"
        calls = spark.range(0, n, 1, 2).selectExpr(
            "1L AS sample_id", "string(id) AS a_id"
        )
        calls.selectExpr("*", "'hom' AS type").write.parquet(source)
        with work_done(spark) as metrics:
            counts = refresh_allele_counts(
                spark, folder, genotypes=source, out_dir=f"{source}-out"
            )
        task_sizes.append(metrics["rows_per_task"])
        assert rows_of(counts.groupBy("new_cases", "new_controls").count()) == [
            (2, 0, n)
        ]
    assert 0 < task_sizes[1] < 2 * task_sizes[0]


def test_failed_refresh_restores_spark_config(spark, biobank, out_dir, configure):
    configure(MAX_PARTITION_BYTES_KEY, "1GB")
    source = f"{biobank()}/genotype_calls.parquet"
    original_conf = spark.conf.getAll
    observed_values = []

    def capture_conf_and_fail(_):
        observed_values.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        raise ArithmeticError

    with pytest.raises(ArithmeticError):
        store = FileTotals(spark, out_dir, [])
        store.refresh(source, lambda: spark.read.parquet(source), capture_conf_and_fail)
    assert observed_values == [str(16 << 20)] and spark.conf.getAll == original_conf
