"""Tests for stored tables, scratch space and file handling."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortscan.sources import scratch
from cohortscan.sources.files import Files
from cohortscan.sources.outputs import decode_file_name, encode_file_name
from cohortscan.sources.stored import StoredTable
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import create_df, rows_of

ROW_SCHEMA = "key string, value int"


def test_upsert_keeps_latest_value_and_is_idempotent_per_load(spark, out_dir):
    table = StoredTable(spark, out_dir, keys=["key"], compact_after=2)
    assert table.upsert("one", create_df(spark, ROW_SCHEMA, [("a", 9), ("b", 1)]))
    assert table.upsert("two", create_df(spark, ROW_SCHEMA, [("a", 2), (None, 2)]))
    assert not table.upsert("one", create_df(spark, ROW_SCHEMA, [("a", 9)]))
    assert rows_of(table.read()) == [("a", 2), ("b", 1), (None, 2)]

    table.upsert("three", create_df(spark, ROW_SCHEMA, [("b", None)]))
    reopened = StoredTable(spark, out_dir, keys=["key"])
    assert reopened.loads() == ["one", "two", "three"]
    expected = [("a", 2), ("b", None), (None, 2)]
    assert rows_of(reopened.versions()) == rows_of(reopened.read()) == expected
    assert reopened.history().count() == 5


def test_failed_upsert_leaves_table_unchanged(spark, out_dir):
    table = StoredTable(spark, out_dir, keys=["key"])
    table.upsert("one", create_df(spark, ROW_SCHEMA, [("a", 1)]))
    fail_on_last_row = "IF(id < 8, 5, raise_error('disk full')) AS value"
    failing_df = spark.range(9).selectExpr("'a' AS key", fail_on_last_row)
    with pytest.raises(Exception, match="disk full"):
        table.upsert("two", failing_df)
    assert rows_of(StoredTable(spark, out_dir, keys=["key"]).read()) == [("a", 1)]
    assert table.upsert("two", create_df(spark, ROW_SCHEMA, [("a", 2)]))


def test_purge_preserves_folders_from_previous_runs(spark, out_dir):
    StoredTable(spark, out_dir).replace(
        "earlier", create_df(spark, ROW_SCHEMA, [("a", 1)])
    )
    (previous_run_folder,) = Path(out_dir).glob("data/*")
    table = StoredTable(spark, out_dir)
    table.replace("own", create_df(spark, ROW_SCHEMA, [("a", 2)]))
    table.replace("current", create_df(spark, ROW_SCHEMA, [("a", 3)]))
    assert table.purge() == [str(previous_run_folder)]
    assert rows_of(spark.read.parquet(f"{out_dir}/data/*").select("value")) == [
        (1,),
        (3,),
    ]


def test_only_buckets_over_threshold_are_compacted(spark, out_dir):
    table = StoredTable(
        spark, out_dir, keys=["key"], compact_after=2, bucket=F.col("key")
    )
    for load_id, keys in enumerate(["ab", "a", "a", ""]):
        table.upsert(
            str(load_id), create_df(spark, ROW_SCHEMA, [(key, load_id) for key in keys])
        )
    assert rows_of(table.versions()) == rows_of(table.read()) == [("a", 2), ("b", 0)]
    assert rows_of(table.read(["b"])) == [("b", 0)] and rows_of(table.read(["c"])) == []
    assert table.purge() == []
    buckets = sorted(
        (path.parent.name[:8], path.name) for path in Path(out_dir).glob("data/*/b*")
    )
    assert buckets == [("00000000", "bucket=b"), ("00000003", "bucket=a")]


def test_read_raises_before_first_load(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()


def test_publish_does_not_overwrite_existing_file(spark, out_dir):
    files, path = Files(spark), f"{out_dir}/note.txt"
    files.publish(path, "første")
    with pytest.raises(FileExistsError):
        files.publish(path, "second")
    assert files.read_text(path) == "første"


def test_file_name_encoding_is_safe_and_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, "~", "~7E", "..", "a\nb"]
    encoded_df = create_df(spark, "text string", zip(texts)).withColumn(
        "name", encode_file_name("text")
    )
    assert encoded_df.filter("name RLIKE '^[A-Za-z0-9._~]+$'").count() == len(texts)
    assert rows_of(encoded_df.select(decode_file_name("name"))) == sorted(zip(texts))


def test_materialize_writes_to_shared_folder(spark):
    folder = scratch.get_shared_folder(spark).removeprefix("file:")
    materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(folder in file for file in materialized_df.inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_shared_folder(mock_spark) == "hdfs:///shared"
