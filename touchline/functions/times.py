"""Time-zone-independent helpers for wall-clock timestamps and calendar fields."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.binding import evaluate_once

_OFFSET = r"(?:Z|[+\-\u2212](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
# The common ISO 8601 date-time format. Spark can cast the capture group directly.
_COMMON_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)" + _OFFSET
)
# All formats: a calendar, week or ordinal date in extended or basic notation, followed by a time
# with optional minutes and seconds, whose last unit may be fractional.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?<year>\d{4})(?<dash>-?)"
    r"(?:(?<month>\d\d)\k<dash>(?<day>\d\d)|W(?<week>\d\d)\k<dash>(?<weekday>[1-7])|(?<nth>\d{3}))"
    r"T(?<hour>[01]\d|2[0-4])(?:(?<colon>:?)(?<minute>[0-5]\d)(?:\k<colon>(?<second>[0-5]\d|60))?)?"
    r"(?:[.,](?<fraction>\d{1,12})\d*)?" + _OFFSET
)
_TIMESTAMP_PARTS = (
    "year",
    "month",
    "day",
    "week",
    "weekday",
    "nth",
    "hour",
    "minute",
    "second",
    "fraction",
)


def kickoff_time(text: Column) -> Column:
    """Parse an ISO 8601 date-time as a local timestamp, or null if it is invalid.

    The UTC offset is dropped, not applied, so a match at 00:30+01:00 keeps its local date.
    24:00 is the start of the next day, and a leap second maps to the preceding second.
    """
    parts_csv = F.regexp_replace(
        text,
        _ISO_TIMESTAMP_PATTERN,
        ",".join(f"${{{part}}}" for part in _TIMESTAMP_PARTS),
    )
    fallback = F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        evaluate_once(F.split(parts_csv, ","), _timestamp_from_parts),
    )
    return F.coalesce(
        F.regexp_extract(text, _COMMON_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz"),
        fallback,
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how load times are stored."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `F.lit` would apply the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from `start` to `end`, negative if `end` is earlier."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("bigint")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would apply the session time zone."""
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def date_text(moment: Column) -> Column:
    """Format the date as yyyy-MM-dd."""
    return moment.cast("date").cast("string")


def date_key(moment: Column) -> Column:
    """Return the date dimension key, an integer in yyyyMMdd format."""
    return F.year(moment) * 10000 + F.month(moment) * 100 + F.dayofmonth(moment)


def calendar_parts(day: Column) -> list[Column]:
    """Return year, month, day and weekday (1 = Sunday, 7 = Saturday) columns."""
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.dayofweek(day).alias("weekday"),
    ]


def _timestamp_from_parts(parts: Column) -> Column:
    int_parts = (parts[i].try_cast("int") for i in range(len(_TIMESTAMP_PARTS) - 1))
    year, month, day, week, weekday, day_of_year, hour, minute, second = int_parts
    # January 4 is always in ISO week 1.
    jan_4 = F.make_date(year, F.lit(1), F.lit(4))
    week_date = F.date_add(jan_4, week * 7 + weekday - F.weekday(jan_4) - 8)
    ordinal_date = F.date_add(jan_4, day_of_year - 4)
    parsed_date = F.coalesce(
        F.when(
            month.isNotNull(), F.concat_ws("-", parts[0], month, day).try_cast("date")
        ),
        F.when(F.weekofyear(week_date) == week, week_date),
        F.when(F.year(ordinal_date) == year, ordinal_date),
    )
    unit_seconds = (
        F.when(second.isNotNull(), 1).when(minute.isNotNull(), 60).otherwise(3600)
    )
    fraction = F.concat(F.lit("0."), parts[len(_TIMESTAMP_PARTS) - 1]).cast(
        "decimal(12,12)"
    )
    whole_seconds = (
        hour * 3600
        + F.zeroifnull(minute) * 60
        + F.least(F.zeroifnull(second), F.lit(59))
    )
    seconds = F.floor(whole_seconds + fraction * unit_seconds, F.lit(6))
    timestamp = parsed_date.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.when(seconds <= 24 * 3600, timestamp)
