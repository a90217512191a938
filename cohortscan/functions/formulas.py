"""Build complex derived columns from a sequence of short, named SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def with_derived_columns(
    df: DataFrame, steps: Mapping[str, str], outputs: Mapping[str, str]
) -> DataFrame:
    """Add or replace the ``outputs`` columns, using ``steps`` as temporary intermediate columns.

    Each step may reference earlier steps. Outputs are emitted by a single-row generator to block
    predicate pushdown, which would copy the fully expanded formula into downstream filters.
    """
    staged_df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in steps.items()))
    drop_cols = ", ".join([*steps, *(name for name in df.columns if name in outputs)])
    fields = ", ".join(f"'{name}', {sql}" for name, sql in outputs.items())
    return staged_df.selectExpr(
        f"* EXCEPT ({drop_cols})", f"inline(array(named_struct({fields})))"
    )
