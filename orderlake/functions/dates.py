"""Helpers for batch dates, date ranges and ``TIMESTAMP_NTZ`` arithmetic."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK = timedelta(days=7)

BatchDates = date | str | Iterable[date | str]


def batch_date(value: date | str) -> date:
    """Parse and validate a batch date. It is used in paths, so only ``yyyy-MM-dd`` is accepted."""
    parsed = date.fromisoformat(str(value))
    if parsed.isoformat() != str(value):
        raise ValueError(f"batch date must be yyyy-MM-dd, not {value!r}")
    return parsed


def normalize_batch_dates(values: BatchDates) -> list[date]:
    """Validate, deduplicate and sort one or more batch dates."""
    raw_dates = [values] if isinstance(values, date | str) else values
    return sorted({batch_date(value) for value in raw_dates})


def date_range(start_date: date | str, end_date: date | str) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    start = batch_date(start_date)
    return [
        start + timedelta(days=offset)
        for offset in range((batch_date(end_date) - start).days + 1)
    ]


def build_date_glob(dates: Iterable[date] | None) -> str:
    """Build a glob pattern matching the given dates, or any date if ``dates`` is None."""
    return (
        "????-??-??"
        if dates is None
        else "{" + (",".join(map(str, dates)) or "never") + "}"
    )


def date_array(dates: Iterable[date]) -> Column:
    """Return the given dates as an array literal."""
    return F.expr(f"CAST(array({_format_date_literals(dates)}) AS ARRAY<DATE>)")


def batch_date_filter(dates: Iterable[date]) -> Column:
    """Build a ``batch_date IN (...)`` predicate that can be pushed down to the scan."""
    literals = _format_date_literals(dates)
    return F.expr(f"batch_date IN ({literals})" if literals else "false")


def order_day() -> Column:
    """Return ``order_ts`` cast to a date."""
    return F.col("order_ts").cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the exact wall-clock seconds between two ``TIMESTAMP_NTZ`` values, unaffected by daylight saving."""
    return (end_ts - start_ts).cast("decimal(18,6)")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a ``TIMESTAMP_NTZ`` value."""
    elapsed = (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")
    return F.floor(elapsed / seconds)


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
