"""Shared test helpers."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortscan.plans.shared_sql import GENOTYPES
from cohortscan.sources.tables import SCHEMAS


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def utc(*fields: int) -> datetime:
    """Create a UTC datetime."""
    return datetime(*fields, tzinfo=UTC)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows, filling missing trailing fields with nulls."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def write_biobank(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the biobank tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def query_duckdb(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the biobank tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def dosage_matrix(
    folder: str, sample_ids: Iterable[int], variant_filter: str = "true"
) -> pd.DataFrame:
    """Return a dense sample-by-variant dosage matrix for called variants matching a SQL filter."""
    genotypes = query_duckdb(
        folder, f"FROM {GENOTYPES} WHERE {variant_filter}"
    ).to_pandas()
    dosages = genotypes.pivot(index="sample_id", columns="variant_id", values="dosage")
    return dosages.reindex(sample_ids).fillna(0.0)


def score(chi2: float) -> float:
    """Return the -log10 p-value of a chi-square (one degree of freedom), using ``math.erfc``."""
    return -math.log10(math.erfc(math.sqrt(chi2 / 2)))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance."""
    actual = _sort_table(actual_df.toArrow())
    expected = _sort_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            rtol = 2e-7 if field.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col, expected_col, rtol, tolerance, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written. ``df`` must already have been collected."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with metrics for the jobs run in the block.

    ``shuffled_rows`` and ``memory`` sum shuffle records written and peak execution memory over
    all stages. ``rows_per_task`` is the highest per-stage mean of shuffle records read per task.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    tracked_stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    for stage in map(store.lastStageAttempt, tracked_stage_ids):
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            memory=stage.peakExecutionMemory(),
        )
        rows_per_task = stage.shuffleReadRecords() // max(stage.numTasks(), 1)
        metrics["rows_per_task"] = max(metrics["rows_per_task"], rows_per_task)


def calls_from_dosages(dosages: np.ndarray, variants: list[str]) -> list[tuple]:
    """Convert a sample-by-variant dosage matrix to genotype calls, numbering samples from 0."""
    zygosity_by_dosage = {1: "het", 2: "hom"}
    return [
        (int(n), variants[m], zygosity_by_dosage[dosages[n, m]])
        for n, m in np.argwhere(dosages)
    ]
