"""Helpers for dates and timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `unix_*` functions convert through the session time zone,
which shifts timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, as_column

ONE_DAY = timedelta(days=1)

# A time zone name such as "Europe/Berlin", or a fixed UTC offset.
Zone = str | timedelta

_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?))"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_UTC_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?)Z\z"


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal, treating a date as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def before(time: ColumnOrName, cutoff: date | datetime) -> Column:
    return as_column(time) < timestamp_literal(cutoff)


def in_date_range(time: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter on `time` that supports predicate pushdown."""
    return (as_column(time) >= timestamp_literal(start_date)) & before(
        time, end_date + ONE_DAY
    )


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Return the month formatted as `YYYY-MM`."""
    return F.substring(day_of(time).cast("string"), 1, 7)


def month_number(time: ColumnOrName) -> Column:
    """Return a month index that increases by one with each calendar month."""
    day = day_of(time)
    return F.year(day) * 12 + F.month(day)


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return F.floor(_whole_seconds(time) / width.total_seconds())


def _whole_seconds(time: ColumnOrName) -> Column:
    """Return whole seconds since 0001-01-01. The value is never negative, so the cast floors it."""
    return (as_column(time) - timestamp_literal(date.min)).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def floor_hour(time: ColumnOrName) -> Column:
    return day_of(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def floor_second(time: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_literal(date.min) + _whole_seconds(time).cast("interval second")


def ceil_second(time: ColumnOrName) -> Column:
    """Round a timestamp up to whole seconds."""
    return floor_second(as_column(time) + timedelta(microseconds=999_999))


def try_parse_time(text: ColumnOrName) -> Column:
    """Parse ISO 8601 text as `timestamp_ntz`, ignoring any UTC offset; return null if invalid.

    The format is validated first because Spark's cast also accepts `12345` and `2024-6-5 1:2`.
    """
    return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_time(text: ColumnOrName) -> Column:
    """Parse like `try_parse_time`, but raise on invalid non-null input regardless of ANSI mode."""
    text = as_column(text)
    parse_error = F.raise_error(F.concat(F.lit("not an ISO 8601 time: "), text))
    return F.when(text.isNotNull(), F.coalesce(try_parse_time(text), parse_error))


def parse_utc(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.fraction]Z` as `timestamp_ntz` in UTC; return null if invalid."""
    return F.regexp_extract(text, _UTC_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def to_local(utc_time: ColumnOrName, zone: Zone) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    if isinstance(zone, timedelta):
        return as_column(utc_time) + zone
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)


def to_utc(local_time: ColumnOrName, zone: Zone) -> Column:
    """Convert a local timestamp in `zone` to UTC.

    Ambiguous times resolve to the earlier instant. Times in a DST gap use the offset in effect
    before the transition.
    """
    if isinstance(zone, timedelta):
        return as_column(local_time) - zone
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local_time)
