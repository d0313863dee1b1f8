"""The default source of the current time for jobs whose caller does not pass one."""

from __future__ import annotations

from datetime import date, datetime, timezone

from shelfrank.functions.times import to_utc

_pinned: datetime | None = None


def freeze_time(timestamp: datetime | None) -> None:
    """Freeze this process's clock at a timestamp, for tests or replaying a past run. Pass None to unfreeze it."""
    global _pinned
    _pinned = timestamp and to_utc(timestamp)


def now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return _pinned or datetime.now(timezone.utc).replace(microsecond=0)


def today() -> date:
    """Return the current UTC date."""
    return now().date()
