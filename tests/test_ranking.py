"""Test that distributed ranking and sampling match window functions over each whole group."""

import pytest
from pyspark.sql import functions as F

from cohortscan.functions.versions import latest_per_key
from cohortscan.operators import ranking
from tests.support import create_df, rows_of

pytestmark = pytest.mark.usefixtures("scattered")

ORDER = "PARTITION BY team ORDER BY score DESC, id"


@pytest.fixture
def scores(spark):
    """Return skewed data: one team has most rows, one has a single row, a third of scores tie."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id = 0 THEN 'solo' WHEN id % 10 = 0 THEN 'small' ELSE 'large' END AS team",
        "CASE WHEN id % 3 = 0 THEN 50 WHEN id % 97 != 0 THEN pmod(hash(id), 100) END AS score",
    )


def test_ranks_within_groups(scores):
    rank_expr = f"row_number() OVER ({ORDER})"
    count_expr = "count(*) OVER (PARTITION BY team)"
    ranked = ranking.with_rank(scores, [F.desc("score"), "id"], ["team"])
    assert rows_of(ranked) == rows_of(scores.selectExpr("*", rank_expr, count_expr))


def test_ranks_without_groups(scores):
    ranked = ranking.with_rank(scores, ["id"]).select("id", "rank", "n_ranked")
    assert rows_of(ranked) == [(n, n + 1, 3000) for n in range(3000)]


def test_reverse_cumulative_max_propagates_across_blocks(scores, monkeypatch):
    monkeypatch.setattr(ranking, "_BLOCK_ROWS", 64)
    ranked = scores.selectExpr("*", f"row_number() OVER ({ORDER}) AS rank")
    expected = ranked.selectExpr(
        "*", "max(id) OVER (PARTITION BY team ORDER BY rank DESC)"
    )
    assert rows_of(
        ranking.with_reverse_cumulative_max(ranked, "id", "best", ["team"])
    ) == rows_of(expected)


def test_top_rows(scores):
    expected = scores.selectExpr("*", f"row_number() OVER ({ORDER}) AS rank").filter(
        "rank <= 40"
    )
    actual = ranking.top_rows(scores, 40, [F.desc("score"), "id"], ["team"])
    assert rows_of(actual) == rows_of(expected)


@pytest.mark.parametrize("n", [0, 1, 299, 1000])
def test_sampling_selects_rows_with_lowest_seeded_hashes(scores, n):
    expected = scores.withColumn("ticket", ranking.seeded_hash(9, "id")).selectExpr(
        *scores.columns,
        "row_number() OVER (PARTITION BY team ORDER BY ticket) AS place",
        "count(*) OVER (PARTITION BY team)",
    )
    sampled = ranking.draw(scores.repartition(7), n, "id", ["team"], seed=9)
    assert rows_of(sampled) == rows_of(expected.filter(f"place <= {n}"))


def test_latest_per_key_treats_null_as_lowest(spark):
    rows = [
        ("a", "old", 1, 9),
        ("a", "unrated", 2, None),
        ("a", "new", 2, -5),
        (None, "x", 1, 1),
    ]
    df = create_df(spark, "key string, payload string, day int, quality int", rows)
    assert rows_of(latest_per_key(df, ["key"], ["day", "quality"])) == rows[2:]
