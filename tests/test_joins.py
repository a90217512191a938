"""Skew-resistant joins must return the same rows as a plain join."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cohortscan.operators import joins
from cohortscan.operators.joins import BROADCAST_SETTING
from tests.support import create_df, physical_plan, rows_of


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows are identical and some join keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 50 != 1 THEN id END AS key"
    return spark.range(4000, numPartitions=16).selectExpr(
        key_expr, "IF(key = 7, 0, id) AS value"
    )


@pytest.fixture
def lookup(spark):
    rows = [(7, "a"), (7, "b"), (3, None), (None, "c"), (-1, "d")]
    return create_df(spark, "key int, label string", rows)


@pytest.fixture
def never_broadcast(configure, scattered):
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, never_broadcast, how):
    salted_df = joins.lookup_join(facts, lookup, "key", how)
    assert "Broadcast" not in physical_plan(salted_df)
    assert rows_of(salted_df) == rows_of(facts.join(lookup, "key", how))


def test_salting_spreads_identical_rows_across_partitions(
    facts, lookup, never_broadcast
):
    partition_ids = (
        joins.lookup_join(facts, lookup, "key")
        .select(F.spark_partition_id())
        .toPandas()
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.5


def test_memory_size_includes_strings_and_nested_values(spark):
    rows = [("x" * 1000, ["y" * 1000] * 2, {"z": "z" * 1000}), (None, None, None)]
    nested_df = create_df(spark, "a string, b array<string>, c struct<z: string>", rows)
    assert 4000 < nested_df.agg(joins.memory_size(nested_df)).first()[0] < 4500


@pytest.mark.parametrize("few", [1, 10_000])
def test_summary_join_matches_plain_join_regardless_of_row_threshold(
    facts, monkeypatch, few
):
    monkeypatch.setattr(joins, "FEW_ROWS", few)
    totals = facts.groupBy("key").count()
    assert rows_of(joins.summary_join(facts, totals, "key")) == rows_of(
        facts.join(totals, "key")
    )


def test_collect_bounded_raises_when_limit_exceeded(spark):
    assert len(joins.collect_bounded(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        joins.collect_bounded(spark.range(4), "things", limit=3)


def test_tiled_bucket_yields_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "_TILE_ROWS", 4)
    items_df = spark.range(30).selectExpr("id", "IF(id < 20, -1, id) AS bucket")
    pairs_df = joins.pair_within_buckets(items_df, "bucket", "id").select(
        "a.id", "b.id"
    )
    assert rows_of(pairs_df) == list(combinations(range(20), 2))
