"""Date and time expressions. Days, weeks and hours are in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    datediff,
    floor,
    last_day,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def truncate_to_week(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def weeks_between(start_monday: Column | str, end_monday: Column | str) -> Column:
    return (datediff(end_monday, start_monday) / 7).cast("int")


def week_start_sequence(start_monday: Column | str, end_monday: Column | str) -> Column:
    """Return an array of all Mondays from `start_monday` to `end_monday`, inclusive."""
    epoch_days = sequence(unix_date(start_monday), unix_date(end_monday), lit(7))
    return transform(epoch_days, lambda day: date_from_unix_date(day))


def parse_strict_date(text: Column) -> Column:
    """Parse a date in the exact format YYYY-MM-DD, returning null for anything else.

    A plain cast is too lenient: it trims whitespace, accepts year 0 and parses '2024' as January 1.
    """
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_release_period(text: Column) -> Column:
    """Parse a release date given as a year, month or day into a struct of precision, first day and last day."""
    day = parse_strict_date(text)
    month = parse_strict_date(concat(text, lit("-01")))
    year = parse_strict_date(concat(text, lit("-01-01")))

    def build_period(precision: str, start: Column, end: Column) -> Column:
        return struct(
            lit(precision).alias("date_precision"),
            start.alias("first_day"),
            end.alias("last_day"),
        )

    null_date = lit(None).cast("date")
    return (
        when(
            text.isNull() | (text == ""), build_period("missing", null_date, null_date)
        )
        .when(day.isNotNull(), build_period("day", day, day))
        .when(month.isNotNull(), build_period("month", month, last_day(month)))
        .when(
            year.isNotNull(), build_period("year", year, last_day(add_months(year, 11)))
        )
        .otherwise(build_period("invalid", null_date, null_date))
    )
