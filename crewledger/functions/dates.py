"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

import calendar
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    date_format,
    date_from_unix_date,
    date_sub,
    hour,
    last_day,
    lit,
    month,
    pmod,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from crewledger.functions import ColumnOrName, as_column
from crewledger.functions.numbers import floor_divide, truncate_divide

MIN_TIMESTAMP = datetime.min
UNIX_EPOCH = datetime(1970, 1, 1)
SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}
UNITS_PER_SECOND = {"millisecond": 1_000, "microsecond": 1_000_000}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def add_interval(timestamp: ColumnOrName, amount: int | Column, unit: str) -> Column:
    """Add whole units to a timestamp, clamping to month end if the day does not exist in the target month."""
    return timestamp_add(
        unit.upper(), lit(amount), as_column(timestamp).cast("timestamp_ntz")
    )


def timestamp_ago(run_time: datetime, amount: int, unit: str) -> Column:
    return add_interval(timestamp_ntz_literal(run_time), -amount, unit)


def date_ago(run_time: datetime, amount: int, unit: str) -> Column:
    """Return ``timestamp_ago`` as a date, for windows that start at midnight regardless of when the job runs."""
    return to_date(timestamp_ago(run_time, amount, unit))


def period_number(unit: str, timestamp: ColumnOrName) -> Column:
    """Return the ordinal of the ``unit`` period containing ``timestamp``. Weeks start on Sunday."""
    timestamp = as_column(timestamp)
    if unit == "day":
        return unix_date(to_date(timestamp)).cast("bigint")
    if unit == "week":
        return floor_divide(unix_date(week_start(timestamp, calendar.SUNDAY)), 7)
    if unit in MONTHS_PER_UNIT:
        return floor_divide(
            year(timestamp) * 12 + month(timestamp) - 1, MONTHS_PER_UNIT[unit]
        )
    elapsed = timestamp.cast("timestamp_ntz") - timestamp_ntz_literal(MIN_TIMESTAMP)
    if unit in SECONDS_PER_UNIT:
        return truncate_divide(elapsed.cast("bigint"), SECONDS_PER_UNIT[unit])
    if unit in UNITS_PER_SECOND:
        return (elapsed.cast("decimal(19,6)") * UNITS_PER_SECOND[unit]).cast("bigint")
    raise ValueError(f"Unknown time unit: {unit!r}")


def count_period_boundaries(
    unit: str, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Return the signed number of ``unit`` boundaries between two timestamps, e.g. 23:59 to 00:01 is one day."""
    return period_number(unit, end) - period_number(unit, start)


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    return count_period_boundaries("microsecond", start, end) / (
        SECONDS_PER_UNIT["hour"] * UNITS_PER_SECOND["microsecond"]
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def week_start(date: ColumnOrName, first_weekday: int = calendar.MONDAY) -> Column:
    """Return the latest ``first_weekday`` on or before ``date``."""
    date = to_date(date)
    return date_sub(date, pmod(weekday(date) - int(first_weekday), lit(7)))


def month_start(date: ColumnOrName) -> Column:
    return trunc(to_date(date), "month")


def period_end(unit: str, date: ColumnOrName) -> Column:
    """Return the last day of the month, quarter or year containing ``date``."""
    return last_day(add_months(trunc(to_date(date), unit), MONTHS_PER_UNIT[unit] - 1))


def month_label(date: ColumnOrName) -> Column:
    """Format a date as an English month label, e.g. ``Jan-2024``."""
    return date_format(date, "MMM-yyyy")


def utc_to_local(utc_time: ColumnOrName, zone: str) -> Column:
    return convert_timezone(lit("UTC"), lit(zone), utc_time)


def epoch_seconds_to_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the years 1 to 9999."""
    seconds = as_column(seconds)
    min_seconds, max_seconds = (
        (bound - UNIX_EPOCH) // timedelta(seconds=1)
        for bound in (datetime.min, datetime.max)
    )
    valid_seconds = when(seconds.between(min_seconds, max_seconds), seconds)
    return date_from_unix_date(
        floor_divide(valid_seconds, SECONDS_PER_UNIT["day"]).cast("int")
    )
