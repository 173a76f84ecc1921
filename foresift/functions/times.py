"""Epoch conversions, durations and calendar fields, in UTC regardless of the session time zone.

The calendar functions take a date or a ``timestamp_ntz``, such as the result of ``epoch_to_utc``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first second of the year 1 and the last second of the year 9999.
FIRST_EPOCH = -62_135_596_800
LAST_EPOCH = 253_402_300_799
SECONDS_PER_UNIT = {
    "seconds": 1,
    "minutes": 60,
    "hours": 3_600,
    "days": 86_400,
    "weeks": 604_800,
}


def nullify_invalid_epoch(seconds: Column) -> Column:
    """Replace epoch seconds outside the years 1 to 9999 with null."""
    return F.when(seconds.between(FIRST_EPOCH, LAST_EPOCH), seconds)


def nullify_invalid_time(time: Column) -> Column:
    """Replace ``timestamp_ntz`` values outside the years 1 to 9999 with null."""
    return F.when(F.year(time).between(1, 9999), time)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(nullify_invalid_epoch(seconds))


def epoch_to_utc(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` holding the UTC wall-clock time."""
    unix_epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", nullify_invalid_epoch(seconds), unix_epoch)


def epoch_to_ctime(seconds: Column) -> Column:
    """Format epoch seconds as C's ``ctime`` does: "Thu Jan  1 00:00:00 1970"."""
    time = epoch_to_utc(seconds)
    extractors = (
        F.dayname,
        F.monthname,
        F.dayofmonth,
        F.hour,
        F.minute,
        F.second,
        F.year,
    )
    text = F.format_string(
        "%s %s %2d %02d:%02d:%02d %d", *(fn(time) for fn in extractors)
    )
    return F.when(time.isNotNull(), text)


def parse_date(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd date. Return null if it is malformed or invalid."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Strictly parse yyyy-MM-dd HH:mm:ss as a UTC timestamp. Return null if it is invalid."""
    matches_format = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(matches_format, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def elapsed_time(start: Column, end: Column, unit: str = "days") -> Column:
    """Return the signed, fractional duration in ``unit`` between two epoch-second columns."""
    return (
        nullify_invalid_epoch(end) - nullify_invalid_epoch(start)
    ) / SECONDS_PER_UNIT[unit]


def ended_early(deadline: Column, changed_at: Column) -> Column:
    """Return 1 if the state changed strictly before the deadline, else 0."""
    return (nullify_invalid_epoch(changed_at) < nullify_invalid_epoch(deadline)).cast(
        "int"
    )


def week_of_year(time: Column) -> Column:
    """Return the week number (1 to 53) in seven-day blocks from 1 January, not the ISO week."""
    return F.ceil(F.dayofyear(time) / 7).cast("int")


def date_parts(time: Column) -> dict[str, Column]:
    """Return the hour, month and year columns, keyed by name."""
    return {"hour": F.hour(time), "month": F.month(time), "year": F.year(time)}


def is_weekend(time: Column) -> Column:
    """Return 1 on Saturdays and Sundays, else 0."""
    return (F.weekday(time) >= 5).cast("int")


def year_flags(
    time: Column, exact: Iterable[int], since: Iterable[int]
) -> dict[str, Column]:
    """Return 0/1 indicator columns named ``is_<year>`` and ``since_<year>``."""
    year = F.year(time)
    return {
        **{f"is_{value}": (year == value).cast("int") for value in exact},
        **{f"since_{value}": (year >= value).cast("int") for value in since},
    }


def year_month(time: Column) -> Column:
    """Return the year and month as a yyyyMM integer."""
    return F.year(time) * 100 + F.month(time)
