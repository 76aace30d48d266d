"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    least,
    lit,
    make_date,
    month,
    pmod,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
    year,
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid.

    A plain cast would accept partial dates such as ``2024-05``.
    """
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def trading_date(local_timestamp: Column) -> Column:
    """The exchange's own date in text such as ``2024-05-02 00:00:00+09:00``.

    Going through a timestamp would move a bar from Tokyo to the previous day.
    """
    return parse_iso_date(substring(local_timestamp, 1, 10))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, lit(_SECONDS_PER_HOUR)))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def month_index(date: Column) -> Column:
    """Convert a date to a sequential month index, for use in month arithmetic and ranges."""
    return year(date) * 12 + month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return make_date(floor(index / 12).cast("int"), pmod(index, lit(12)) + 1, lit(1))


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""

    def count_weekdays_before(date: Column) -> Column:
        weeks = floor((unix_date(date) - weekday(date)) / 7)
        return weeks * 5 + least(weekday(date), lit(5))

    return (
        count_weekdays_before(end_date) - count_weekdays_before(date_add(start_date, 1))
    ).cast("int")
