"""Read and write job outputs: Parquet tables, optionally partitioned, and cohort sample lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32


def encode_file_name(expr: str) -> Column:
    """Encode the value of SQL expression ``expr`` for use in a file name on any file system.

    Letters, digits, '.' and '_' are unchanged. Other bytes are hex-escaped (e.g. '~2F'), and the
    empty string becomes '~'.
    """
    encoded = f"url_encode({expr})"
    for char, escaped in (("%", "~"), ("+", "~20"), ("*", "~2A"), ("-", "~2D")):
        encoded = f"replace({encoded}, '{char}', '{escaped}')"
    return F.expr(rf"""CASE WHEN {expr} RLIKE r'^[\w.]+\z' THEN {expr}
                  WHEN {expr} = '' THEN '~'
                  ELSE {encoded} END""")


def decode_file_name(expr: str) -> Column:
    """Decode a value produced by ``encode_file_name``."""
    return F.expr(f"""CASE WHEN NOT contains({expr}, '~') THEN {expr}
                 WHEN {expr} = '~' THEN ''
                 ELSE url_decode(replace({expr}, '~', '%')) END""")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_unsorted(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write a new table partitioned by ``partition_cols``, which should have low cardinality.

    Each task keeps one writer open per output partition, avoiding a shuffle and a sort. A task
    that sees more than ``_OPEN_FILES`` partition values falls back to sorting its remaining rows.
    """
    conf = df.sparkSession.conf
    previous_limit = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), _OPEN_FILES))
    try:
        df.write.partitionBy(*partition_cols).parquet(path)
    finally:
        conf.set(_OPEN_FILES_SETTING, previous_limit)


def write_partitioned(
    df: DataFrame, path: str, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table partitioned by the string column ``key`` and read it back.

    Each task writes its own rows, so large partitions are written in parallel. With ``order_by``,
    the rows of each partition are sorted when its files are read in name order.
    """
    encoded_df = df.withColumn(key, encode_file_name(key))
    if order_by:
        encoded_df = encoded_df.orderBy(key, *order_by)
    encoded_df.write.partitionBy(key).parquet(path)
    return read_partitioned(df.sparkSession, path, key, df.schema).selectExpr(
        *df.columns
    )


def read_partitioned(
    spark: SparkSession, path: str, key: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by ``write_partitioned``. Filters on ``key`` use partition pruning."""
    if schema is None:
        schema = spark.read.parquet(path, recursiveFileLookup=True).schema.add(
            key, "string"
        )
    return (
        spark.read.schema(schema).parquet(path).withColumn(key, decode_file_name(key))
    )


def write_cohorts(cohorts: DataFrame, path: str) -> DataFrame:
    """Write sample ids as CSV with a header, partitioned by cohort, and read them back."""
    encoded_df = cohorts.select(
        encode_file_name("cohort_id").alias("cohort_id"), "sample_id"
    )
    encoded_df.write.partitionBy("cohort_id").csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return read_cohorts(cohorts.sparkSession, path, dict(cohorts.dtypes)["sample_id"])


def read_cohorts(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Read the output of ``write_cohorts`` as ``cohort_id`` and ``sample_id`` columns."""
    cohorts = spark.read.csv(
        path, f"sample_id {id_type}, cohort_id string", header=True
    )
    return cohorts.select(decode_file_name("cohort_id").alias("cohort_id"), "sample_id")
