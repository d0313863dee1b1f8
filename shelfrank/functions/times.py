"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from shelfrank.functions.sql import literal

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, timezone.utc)


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def period_start(timestamp: str, period_seconds: int) -> str:
    """Truncate a timestamp to the start of its UTC period, such as an hour or a day."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / {period_seconds}) * {period_seconds})"


def on_or_after_day(timestamp: str, start_date: date) -> str:
    """Match timestamps on or after ``start_date`` in UTC, with no upper bound.

    The column is compared directly with a literal to allow predicate pushdown to the file scan.
    """
    return f"{timestamp} >= {literal(start_of_day(start_date))}"


def within_hours(timestamp: str, now: datetime, hours: int) -> str:
    """Match timestamps from exactly ``hours`` before ``now`` onward, with no upper bound."""
    return f"{timestamp} >= {literal(to_utc(now) - timedelta(hours=hours))}"


def on_or_before_day(timestamp: str, end_date: date) -> str:
    """Match timestamps on or before ``end_date`` in UTC."""
    return (
        f"{timestamp} <= {literal(datetime.combine(end_date, time.max, timezone.utc))}"
    )


def between_days(timestamp: str, start_date: date, end_date: date) -> str:
    """Match timestamps from ``start_date`` through ``end_date`` in UTC, inclusive."""
    return f"({on_or_after_day(timestamp, start_date)} AND {on_or_before_day(timestamp, end_date)})"
