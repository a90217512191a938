"""Deduplicate versioned rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregation, so hot keys are reduced before the shuffle and streaming is supported.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.expr(f"max(struct({', '.join([*order_by, *value_cols])})) AS _latest")
    columns = (name if name in keys else f"_latest.{name}" for name in df.columns)
    return df.groupBy(*keys).agg(latest).selectExpr(*columns)
