"""Fault injection in an isolated Spark session, for testing task retries."""

from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql import GroupedData, SparkSession
from pyspark.sql.classic.dataframe import DataFrame


def _make_first_attempts_fail() -> None:
    map_in_arrow = DataFrame.mapInArrow
    apply_in_arrow = GroupedData.applyInArrow

    def failing_map(df: DataFrame, func: Callable, schema) -> DataFrame:
        def fail_once(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a failure that is made up for the test")

        return map_in_arrow(df, fail_once, schema)

    def failing_apply(grouped: GroupedData, func: Callable, schema) -> DataFrame:
        return failing_map(apply_in_arrow(grouped, func, schema), iter, schema)

    DataFrame.mapInArrow, GroupedData.applyInArrow = failing_map, failing_apply


def _run_with_failures(check: Callable, *arguments) -> int:
    _make_first_attempts_fail()
    conf = {"spark.sql.shuffle.partitions": 4, "spark.ui.enabled": False}
    with SparkSession.builder.master("local[4, 2]").config(
        map=conf
    ).getOrCreate() as spark:
        spark.sparkContext.setLogLevel("OFF")
        check(spark, *arguments)
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup())
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            info.numFailedTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )


def count_recovered_failures(check: Callable, *arguments) -> int:
    """Run ``check(spark, *arguments)`` in a subprocess and return the number of failed tasks.

    Every ``mapInArrow`` or ``applyInArrow`` task fails on its first attempt, after writing its files.
    """
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_run_with_failures, check, *arguments).result()
