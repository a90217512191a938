"""Ranking, top-N and random sampling within groups that may be too large for one task.

A plain window function processes each group in a single task. These functions return the same
results while distributing each group across the cluster. Grouping columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.operators.joins import summary_join
from cohortscan.sources.scratch import materialize

# Default seed for all reproducible sampling.
DEFAULT_SEED = 5131989

_BLOCK_ROWS = 50_000
_TOP_HEATS = 64


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` within each group and the group size ``n_ranked``.

    ``order_by`` must be unique within a group. Rows are range-partitioned, sorted and materialized,
    which fixes their positions within each partition; the partition sizes then give the offsets.
    """
    ordered = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed = materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = indexed.groupBy(*group_by, "_range").agg(
        F.expr("count(*) AS _rows"), F.expr("max(_place) AS _last")
    )
    partition_sql = f"PARTITION BY {', '.join(group_by) or '_range >= 0'}"
    offsets = partition_stats.selectExpr(
        *group_by,
        "_range",
        f"sum(_rows) OVER ({partition_sql} ORDER BY _range) - _last AS _offset",
        f"sum(_rows) OVER ({partition_sql}) AS n_ranked",
    )
    ranked = summary_join(indexed, offsets, [*group_by, "_range"])
    return ranked.selectExpr(*df.columns, "_place + _offset AS rank", "n_ranked")


def with_reverse_cumulative_max(
    ranked: DataFrame, value: str, name: str, group_by: Sequence[str]
) -> DataFrame:
    """Add the maximum of the SQL expression ``value`` over the current and every later ``rank``."""
    keys_sql = ", ".join(group_by)
    bucketed = ranked.selectExpr(
        "*", f"rank div {_BLOCK_ROWS} AS _block", f"{value} AS _value"
    )
    block_maxima = bucketed.groupBy(*group_by, "_block").agg(
        F.expr("max(_value) AS _value")
    )
    later_block_maxima = block_maxima.selectExpr(
        *group_by,
        "_block",
        f"""max(_value) OVER (PARTITION BY {keys_sql} ORDER BY _block DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _beyond""",
    )
    running_max_sql = (
        f"max(_value) OVER (PARTITION BY {keys_sql}, _block ORDER BY rank DESC)"
    )
    joined = summary_join(bucketed, later_block_maxima, [*group_by, "_block"])
    return joined.selectExpr(
        *ranked.columns, f"greatest({running_max_sql}, _beyond) AS {name}"
    )


def top_rows(
    df: DataFrame, n: int, order_by: Sequence[str | Column], group_by: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Each group is first salted into a fixed number of buckets and reduced to the top ``n`` per
    bucket, so the final ranking processes a bounded number of rows regardless of group size.
    """

    def keep_top_n(rows: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return rows.withColumn("rank", row_number).filter(f"rank <= {n}")

    salted = df.selectExpr("*", f"pmod(spark_partition_id(), {_TOP_HEATS}) AS _heat")
    return keep_top_n(keep_top_n(salted, *group_by, "_heat").drop("_heat"), *group_by)


def seeded_hash(seed: int, *identity: str) -> Column:
    """Hash the ``identity`` columns to a deterministic pseudo-random integer in [0, 2^63)."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(identity)}), 1)"
    )


def draw(
    df: DataFrame, n: int, identity: str, group_by: Sequence[str], seed: int
) -> DataFrame:
    """Sample exactly ``n`` rows per group (all, if fewer), uniformly and without replacement.

    The rows with the lowest hashes are selected, so the sample depends on the seed and on
    ``identity``, a column that is unique within a group, but not on row order or partitioning. Adds
    ``draw_no`` and the group size ``n_records``. A log2 histogram of the hashes gives each group's
    cutoff, so only about ``n`` to ``2n`` rows per group are shuffled.
    """
    if n < 0:
        raise ValueError(f"cannot draw {n} rows")
    partition_sql = f"PARTITION BY {', '.join(group_by)}"
    hashed = df.withColumn("_ticket", seeded_hash(seed, identity))
    hashed = hashed.selectExpr("*", "floor(log2(1D + _ticket)) AS _magnitude")
    histogram = hashed.groupBy(*group_by, "_magnitude").count()
    histogram = histogram.selectExpr(
        "*", f"sum(count) OVER ({partition_sql} ORDER BY _magnitude) AS _so_far"
    )
    cutoffs = histogram.groupBy(*group_by).agg(
        F.expr(f"max(IF(_so_far - count < {n}, _magnitude, -1)) AS _limit"),
        F.expr("sum(count) AS n_records"),
    )
    candidates = summary_join(hashed, cutoffs, group_by).filter("_magnitude <= _limit")
    row_number_sql = (
        f"row_number() OVER ({partition_sql} ORDER BY _ticket, {identity}) AS draw_no"
    )
    return candidates.selectExpr(*df.columns, row_number_sql, "n_records").filter(
        f"draw_no <= {n}"
    )
