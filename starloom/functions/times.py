"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Inclusive bounds covering the years 1 to 9999.
_VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


class WeekdayNumbering(Enum):
    """Day-of-week numbering conventions used by data warehouses."""

    MONDAY_0 = "monday_0"
    SUNDAY_0 = "sunday_0"
    SUNDAY_1 = "sunday_1"


def date_to_epoch_ms(day: date) -> int:
    """Return the start of a day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def utc_time(epoch_ms: ColumnOrName, cut_to_ms: int = 1) -> Column:
    """Convert epoch milliseconds to TIMESTAMP_NTZ, rounded down to a multiple of ``cut_to_ms``.

    Values outside the years 1 to 9999 return null.
    """
    epoch_ms = as_column(epoch_ms)
    floored_ms = epoch_ms if cut_to_ms == 1 else epoch_ms - F.pmod(epoch_ms, cut_to_ms)
    epoch = F.expr(_EPOCH)
    return F.when(
        epoch_ms.between(*_VALID_EPOCH_MS_RANGE),
        F.timestamp_add("MILLISECOND", floored_ms, epoch),
    )


def timestamp_to_epoch_ms(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), as_column(timestamp))


def utc_date(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(epoch_ms) / DAY_MS).try_cast("int"))


def utc_week(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to the week's start date (Monday)."""
    return F.trunc(utc_date(epoch_ms), "week")


def weekday(timestamp: ColumnOrName, numbering: WeekdayNumbering) -> Column:
    """Return the day of the week for a date or timestamp."""
    if numbering is WeekdayNumbering.MONDAY_0:
        return F.weekday(timestamp)
    if numbering is WeekdayNumbering.SUNDAY_0:
        return F.dayofweek(timestamp) - 1
    return F.dayofweek(timestamp)


def calendar_parts(
    timestamp: ColumnOrName, numbering: WeekdayNumbering
) -> dict[str, Column]:
    """Return the attribute columns for a date dimension.

    ``week`` is the ISO week but ``year`` is the calendar year, so 2018-12-31 is week 1 of 2018.
    """
    return {
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp, numbering),
    }
