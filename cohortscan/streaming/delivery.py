"""Read a table's files as a stream and upsert the results into a stored table."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortscan.operators.joins import SHUFFLE_PARTITIONS
from cohortscan.sources.files import Files
from cohortscan.sources.stored import StoredTable, require_settings

Transform = Callable[[DataFrame], DataFrame]


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def start_upsert_stream(
    changes: DataFrame,
    table: StoredTable,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregation's updated rows into ``table``.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such
    as '1 minute'. The checkpoint is stored in the table's folder. Each load is named after its
    batch id, so replaying a micro-batch after a crash is idempotent. ``state_partitions`` defaults
    to the session's shuffle partition count and can't be changed after the first run.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(f"batch {batch_id}", batch_df):
            # A skipped batch must still be evaluated so that its aggregation state is committed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/progress")
        .trigger(**trigger)
        .foreachBatch(upsert_batch)
    )
    # The query copies the session config at startup, so a temporary override is enough.
    n_partitions = state_partitions or table.spark.conf.get(SHUFFLE_PARTITIONS)
    with _override_conf(table.spark, SHUFFLE_PARTITIONS, n_partitions):
        return writer.start()


def follow(
    path: str,
    source_df: DataFrame,
    transform: Transform,
    table: StoredTable,
    n_batches: int,
) -> DataFrame:
    """Incrementally update ``table`` from the Parquet data at ``path``, and return its contents.

    ``source_df`` is a batch read of that data with only the columns ``transform`` needs. A folder
    is streamed in place in up to ``n_batches`` micro-batches, and later calls ingest only new
    files. A single file can't span micro-batches, so it is first split into that many staged
    batches. It must also be immutable: resuming after it has changed raises ``ValueError``.
    """
    spark, files = table.spark, Files(table.spark)
    n_files = len(source_df.inputFiles())
    # Every batch writes files for every state partition, and Spark never coalesces small ones.
    max_partitions = max(n_files, spark.sparkContext.defaultParallelism)
    n_partitions = min(max_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))

    def process_available_files(folder: str, **options) -> None:
        options["recursiveFileLookup"] = True
        # The default maxFileAge would skip files that arrive with an old modification time.
        reader = spark.readStream.schema(source_df.schema).options(
            maxFileAge="36500d", **options
        )
        changes = transform(reader.parquet(folder))
        start_upsert_stream(
            changes, table, state_partitions=n_partitions
        ).awaitTermination()

    version = files.file_version(path)
    require_settings(
        spark, table.path, {"source": files.address(path), "source content": version}
    )
    if version is None:
        process_available_files(
            path, maxFilesPerTrigger=max(1, math.ceil(n_files / n_batches))
        )
        return table.read() if table.loads() else transform(source_df.limit(0))

    staging_dir = f"{table.path}/waiting"
    input_dir = f"{table.path}/inbox"
    if not files.exists(staging_dir):
        _write_micro_batches(source_df, n_batches, files, staging_dir)

    # The query stops after each staged batch and resumes from its checkpoint for the next.
    pending_batches = files.names(staging_dir)
    for name in pending_batches:
        files.move(f"{staging_dir}/{name}", f"{input_dir}/{name}")
        process_available_files(input_dir)
    if not pending_batches:
        process_available_files(input_dir)
    return table.read()


def _write_micro_batches(
    df: DataFrame, n_batches: int, files: Files, folder: str
) -> None:
    """Distribute chunks of rows round-robin into one subfolder per micro-batch.

    Output is written to a temporary folder and renamed to ``folder`` only once it is complete.
    """
    temp_dir = files.new_folder(folder.rpartition("/")[0], "draft").path
    chunk_id_expr = "shiftright(monotonically_increasing_id(), 7)"
    batched_df = df.selectExpr("*", f"pmod({chunk_id_expr}, {n_batches}) AS delivery")
    batched_df.write.partitionBy("delivery").parquet(temp_dir)
    if not files.names(temp_dir):
        # Write an empty batch so the stored table still gets its schema.
        df.write.parquet(f"{temp_dir}/delivery=0")
    files.move(temp_dir, folder)
