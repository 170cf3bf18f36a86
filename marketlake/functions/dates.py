"""Date part and duration expressions, all independent of the session time zone."""

from __future__ import annotations


def month_of(timestamp: str) -> str:
    """Format a date or timestamp as `yyyy-MM`."""
    return f"substring(string(date({timestamp})), 1, 7)"


def month_number(month: str) -> str:
    """Convert `yyyy-MM` to a month index, so that consecutive months differ by one."""
    return f"(bigint(substring({month}, 1, 4)) * 12 + bigint(substring({month}, 6, 2)))"


def elapsed_days(start: str, end: str) -> str:
    """Count 24-hour days from `start` to `end`, rounding down: -1 hour gives -1 and 23 hours gives 0."""
    interval = f"({end} - {start})"
    truncated_days = f"extract(DAY FROM {interval})"
    return f"bigint({truncated_days} - int({interval} < make_dt_interval({truncated_days})))"
