"""Column expressions for individual genotype calls."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum read depth and quality (inclusive) for a high-confidence call.
MIN_DEPTH = 10
MIN_QUALITY = 20


def dosage() -> Column:
    """Return the ALT allele count: 2 if the call type is exactly 'hom', else 1 (even if null)."""
    return F.expr("IF(type = 'hom', 2, 1)")


def has_invalid_call_type() -> Column:
    """Return whether the call type is null or is neither 'hom' nor 'het'."""
    return F.expr("type IS NULL OR type NOT IN ('hom', 'het')")


def has_low_quality() -> Column:
    """Return whether the call quality is null or below ``MIN_QUALITY``."""
    return F.expr(f"quality IS NULL OR quality < {MIN_QUALITY}")


def call_day() -> Column:
    """Return the call's UTC date, regardless of the session time zone."""
    return F.expr("date_from_unix_date(int(floor(unix_seconds(called_at) / 86400)))")


def call_quarter() -> Column:
    """Return the first day of the call's UTC calendar quarter."""
    return F.trunc(call_day(), "quarter")


def format_quarter(day: date) -> str:
    """Format a date as a quarter label, such as '2023Q1'."""
    return f"{day.year}Q{(day.month + 2) // 3}"


def within_quarters(quarters: Iterable[str]) -> Column:
    """Build a filter for calls in the given quarters, using ranges to allow predicate pushdown."""
    predicates = ["false"]
    for label in quarters:
        year, quarter = map(int, label.split("Q"))
        start, end = (
            f"make_timestamp({year + offset // 4}, {1 + offset % 4 * 3}, 1, 0, 0, 0, 'UTC')"
            for offset in (quarter - 1, quarter)
        )
        predicates.append(f"(called_at >= {start} AND called_at < {end})")
    return F.expr(" OR ".join(predicates))
