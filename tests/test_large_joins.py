"""Test that joins above the broadcast threshold match standard joins with little or no shuffle."""

import pytest

from cohortscan.operators import joins, row_masks
from cohortscan.operators.joins import BROADCAST_SETTING
from cohortscan.operators.key_filter import KeyFilter
from cohortscan.operators.row_masks import AddressableTable, row_mask_join
from cohortscan.sources.outputs import write_table
from tests.support import create_df, physical_plan, rows_of, shuffled_rows

N_FACT_ROWS = 60_000


@pytest.fixture(scope="module")
def facts(spark, tmp_path_factory):
    """Write a six-file fact table with a hot key in a third of the rows and some null keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 != 1 THEN id END AS key"
    df = spark.range(N_FACT_ROWS, numPartitions=6).selectExpr(
        key_expr, "string(id) AS payload"
    )
    return write_table(df, str(tmp_path_factory.mktemp("facts") / "a table"))


@pytest.fixture
def lookup(spark, configure):
    """Return a lookup table that is too large to broadcast.

    Its keys include duplicates and a null, and differ in type from the fact table's keys.
    """
    configure(BROADCAST_SETTING, 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return create_df(
        spark, "key int", [(key,) for key in [None, 0, 20, *range(0, N_FACT_ROWS, 20)]]
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_prefiltered_join_shuffles_few_unmatched_rows(facts, lookup, how):
    joined = joins.lookup_join(facts, lookup, "key", how)
    assert rows_of(joined) == rows_of(facts.join(lookup, "key", how))
    assert shuffled_rows(joined) < lookup.count() + 2000 + N_FACT_ROWS / 100


@pytest.mark.parametrize(
    "join, how", [(joins.lookup_join, "inner"), (joins.screened_join, "left")]
)
def test_value_lookup_shuffles_few_unmatched_rows(facts, lookup, join, how):
    lookup_with_values = lookup.selectExpr("key", "array(key, NULL) AS value")
    joined = join(facts, lookup_with_values, ["key"], how)
    assert rows_of(joined) == rows_of(facts.join(lookup_with_values, "key", how))
    assert shuffled_rows(joined) < lookup.count() + 2000 + N_FACT_ROWS / 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefilter_matches_equal_keys_with_different_representations(spark, how):
    values = ["-0.0", "0.0", "NaN", "1.5", "2.5", None]
    pairs = create_df(
        spark, "name string, b int", [(a, b) for a in values for b in (1, None)]
    )
    left = pairs.selectExpr("name", "float(name) AS a", "b")
    right = pairs.filter("name NOT IN ('-0.0', '2.5')").selectExpr(
        "double(name) a", "bigint(b) b"
    )
    join_keys = ["a", "b"]
    actual = joins.screened_join(left, right, join_keys, how)
    expected = left.join(right, join_keys, how)
    assert actual.dtypes == expected.dtypes and rows_of(actual.drop("a")) == rows_of(
        expected.drop("a")
    )


def test_key_filter_respects_size_limit_and_has_no_false_negatives(spark):
    keys = spark.range(20_000).selectExpr(
        "string(id) AS a", "struct(id % 7, NULL AS gap) AS b"
    )
    keys = keys.withColumn("b", keys["b"].cast("struct<x: int, y: int>"))
    unmatched_keys = keys.selectExpr("concat(a, '!') AS a", "b")
    for max_bytes, max_fpp in (1 << 20, 0.004), (30_000, 0.15):
        key_filter = KeyFilter.of(keys, ["a", "b"], max_bytes)
        assert joins.measure_memory_size(key_filter.blocks) <= max_bytes
        assert [df.count() for df in key_filter.split(keys)] == [20_000, 0]
        n_false_positives, n_rejected = (
            df.count() for df in key_filter.split(unmatched_keys)
        )
        assert (
            n_false_positives + n_rejected == 20_000
            and n_false_positives < max_fpp * 20_000
        )
    assert KeyFilter.of(keys, ["a", "b"], 1000) is None


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_row_mask_join_avoids_shuffle_with_hot_key(
    spark, facts, lookup, configure, monkeypatch, how
):
    monkeypatch.setattr(row_masks, "_PAGE_ROWS", 4096)
    configure(BROADCAST_SETTING, 0)
    with_hot_key = lookup.union(create_df(spark, "key int", [(-1,)]))
    joined = row_mask_join(facts, with_hot_key, "key", how)
    assert (
        "Exchange" not in physical_plan(joined)
        and joined.inputFiles() == facts.inputFiles()
    )
    assert rows_of(joined) == rows_of(facts.join(with_hot_key, "key", how))


def test_duplicate_rows_in_derived_table_get_distinct_addresses(spark, facts):
    edge_case_exprs = (
        "map(1, 2) AS address",
        "1 AS _metadata",
        "explode(array(1, 1)) AS copy",
    )
    table = AddressableTable(
        facts.filter("key = 2").selectExpr("key", *edge_case_exprs)
    )
    first_address = table.select().orderBy("address").limit(1)
    assert (
        table.only(first_address).collect()
        == table.without(first_address).collect()
        == [(2, {1: 2}, 1, 1)]
    )


def test_joins_handle_empty_inputs(facts, lookup):
    assert (
        row_mask_join(facts, lookup.limit(0), "key", "left_anti").count() == N_FACT_ROWS
    )
    assert row_mask_join(facts.limit(0), lookup, "key", "left_semi").count() == 0
    assert (
        joins.screened_join(facts, lookup.limit(0), ["key"], "left_anti").count()
        == N_FACT_ROWS
    )
