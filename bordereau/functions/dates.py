"""Calendar arithmetic on epoch milliseconds.

The mart stores every timestamp as a BIGINT. Filters compare the raw values to allow predicate pushdown;
timestamps are converted only for grouping and display. The time zone is always an argument, so no result
depends on the session time zone.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    make_timestamp_ltz,
    quarter,
    timestamp_millis,
    unix_millis,
    when,
    year,
)

from bordereau.functions.columns import Operand, as_column

DAY_MILLIS = 86_400_000
YEAR_MILLIS = 365 * DAY_MILLIS
DEFAULT_ZONE = "-07:00"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MILLISECOND = timedelta(milliseconds=1)


def _parse_timezone(tz: str) -> tzinfo:
    if re.fullmatch(r"[+-]\d\d:\d\d", tz):
        return datetime.strptime(tz, "%z").tzinfo
    return ZoneInfo(tz)


def to_epoch_millis(iso_string: str, tz: str = DEFAULT_ZONE) -> int:
    """Convert an ISO date or datetime to epoch milliseconds, assuming `tz` if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    return (
        parsed.replace(tzinfo=parsed.tzinfo or _parse_timezone(tz)) - _EPOCH
    ) // _MILLISECOND


def to_day_number(iso_date: str) -> int:
    """Convert an ISO date to days since 1970-01-01."""
    return (date.fromisoformat(iso_date) - _EPOCH.date()).days


def instant_or_now(timestamp: int | None) -> int:
    """Return `timestamp`, or the current time if None, read once so all tasks and retries use the same value."""
    return time.time_ns() // 1_000_000 if timestamp is None else timestamp


def local_millis(timestamp: Operand, tz: str = DEFAULT_ZONE) -> Column:
    """Return the wall-clock time in `tz` as milliseconds since 1970-01-01 00:00 local time."""
    fixed_offset = _parse_timezone(tz).utcoffset(None)
    if fixed_offset is not None:
        return as_column(timestamp).cast("bigint") + fixed_offset // _MILLISECOND
    return unix_millis(from_utc_timestamp(timestamp_millis(as_column(timestamp)), tz))


def day_number(timestamp: Operand, tz: str = DEFAULT_ZONE) -> Column:
    """Return the local date as days since 1970-01-01."""
    return floor(local_millis(timestamp, tz) / DAY_MILLIS)


def local_date(timestamp: Operand, tz: str = DEFAULT_ZONE) -> Column:
    """Return the local date as a DATE column."""
    return date_from_unix_date(day_number(timestamp, tz).cast("int"))


def format_date(timestamp: Operand, pattern: str, tz: str = DEFAULT_ZONE) -> Column:
    """Format the local date with a Spark date pattern such as `yyyyMMdd`."""
    return date_format(local_date(timestamp, tz), pattern)


def whole_days(start: Operand, end: Operand, tz: str = DEFAULT_ZONE) -> Column:
    """Count complete wall-clock days from `start` to `end`, rather than date boundaries crossed."""
    if _parse_timezone(tz).utcoffset(None) is None:
        start = local_millis(start, tz)
        end = local_millis(end, tz)
    return call_function("div", as_column(end) - as_column(start), lit(DAY_MILLIS))


def month_number(timestamp: Operand, tz: str = DEFAULT_ZONE) -> Column:
    """Return the local month index, `year * 12 + month - 1`, which is cheap to group by and subtract."""
    date_col = local_date(timestamp, tz)
    return year(date_col) * 12 + F.month(date_col) - 1


def month_label(month_index: Operand) -> Column:
    """Format a month index as a label such as `2022-11`."""
    return date_format(
        add_months(lit("2000-01-01"), as_column(month_index) - 2000 * 12), "yyyy-MM"
    )


def quarter_number(timestamp: Operand, tz: str = DEFAULT_ZONE) -> Column:
    """Return the local quarter index, `year * 4 + quarter - 1`."""
    date_col = local_date(timestamp, tz)
    return year(date_col) * 4 + quarter(date_col) - 1


def quarter_start(quarter_index: Operand, tz: str = DEFAULT_ZONE) -> Column:
    """Return the start of the given quarter in epoch milliseconds."""
    quarter_index = as_column(quarter_index)
    first_day = (
        floor(quarter_index / 4).cast("int"),
        quarter_index % 4 * 3 + 1,
        lit(1),
    )
    return unix_millis(make_timestamp_ltz(*first_day, lit(0), lit(0), lit(0), lit(tz)))


def quarter_label(quarter_index: Operand) -> Column:
    """Format a quarter index as a label such as `2022-Q4`."""
    quarter_index = as_column(quarter_index)
    return concat(floor(quarter_index / 4), lit("-Q"), quarter_index % 4 + 1)


@dataclass(frozen=True)
class Months:
    """An inclusive range of accounting months. Each month closes at the start of the next."""

    first: int
    last: int
    tz: str = DEFAULT_ZONE

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError("the last month lies before the first")

    @classmethod
    def between(cls, first: str, last: str, tz: str = DEFAULT_ZONE) -> Months:
        """Create an inclusive range from two `yyyy-MM` labels."""
        days = [date.fromisoformat(f"{label}-01") for label in (first, last)]
        return cls(*(day.year * 12 + day.month - 1 for day in days), tz)

    def first_instant(self, month_index: int) -> int:
        """Return the start of the given month in epoch milliseconds."""
        return to_epoch_millis(
            f"{month_index // 12:04d}-{month_index % 12 + 1:02d}-01", self.tz
        )

    @property
    def start(self) -> int:
        """The start timestamp of the first month (inclusive)."""
        return self.first_instant(self.first)

    @property
    def end(self) -> int:
        """The closing timestamp of the last month (exclusive)."""
        return self.first_instant(self.last + 1)

    def close(self, month_index: Operand) -> Column:
        """Return the closing timestamp of the given month, or null if it is outside the range."""
        close_literals = ", ".join(
            f"{self.first_instant(month + 1)}L"
            for month in range(self.first, self.last + 1)
        )
        return get(
            expr(f"array({close_literals})"), as_column(month_index) - self.first
        )

    def first_closing_after(self, timestamp: Operand) -> Column:
        """Return the first month in the range that closes after `timestamp`, or `last + 1` if none does."""
        timestamp = as_column(timestamp)
        return (
            when(timestamp < self.start, self.first)
            .when(timestamp >= self.end, self.last + 1)
            .otherwise(month_number(timestamp, self.tz))
        )

    def first_closing_from(self, timestamp: Operand) -> Column:
        """Return the first month in the range that closes at or after `timestamp`, or `last + 1` if none does."""
        return self.first_closing_after(as_column(timestamp) - 1)
