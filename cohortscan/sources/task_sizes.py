"""Spark settings that bound task size, so larger inputs only increase the number of tasks."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_PARTITIONS = 20_000
# These limits are low because genotypes are about 20 times larger in memory than on disk.
SCAN_BYTES = 16 << 20
_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": SCAN_BYTES // 2,
}


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session-wide settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_size(
    spark: SparkSession, input_bytes: int = 0
) -> AbstractContextManager[None]:
    """Limit scan and shuffle partition sizes for jobs that run inside the context.

    Shuffles get one partition per task needed to scan ``input_bytes``, and adaptive query
    execution coalesces the small ones. Settings that already give smaller partitions are kept.
    """
    limits = {
        key: min(_parse_byte_size(spark.conf.get(key)), limit)
        for key, limit in _BYTE_LIMITS.items()
    }
    n_partitions = min(
        1 + input_bytes // limits["spark.sql.files.maxPartitionBytes"], _MAX_PARTITIONS
    )
    return overridden(
        spark,
        limits
        | {
            _SHUFFLE_PARTITIONS_KEY: max(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), n_partitions
            )
        },
    )
