"""Timestamp helpers that are independent of the session time zone.

Spark's `date_trunc`, `to_date` and `date_format` use the session time zone, so these helpers
use epoch arithmetic instead. An *epoch hour* is the number of whole UTC hours since 1970.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from bookwatch.functions.columns import as_column

PACIFIC = "America/Los_Angeles"

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

# The English abbreviations that HTTP dates use.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_HTTP_DAY = rf"(?:{'|'.join(WEEKDAYS)}), \d\d (?:{'|'.join(MONTHS)}) {_YEAR}"
_HTTP_DATE = rf"\A{_HTTP_DAY} {_TIME} (?:GMT|UTC)\z"
_ISO_TIME = rf"\A{_YEAR}-\d\d-\d\dT{_TIME}(?:\.\d{{6}})?\+00:00\z"


def epoch_hour(ts: Column | str) -> Column:
    """Return the epoch hour containing `ts`."""
    return floor(unix_seconds(ts) / SECONDS_PER_HOUR)


def hour_start(number: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(as_column(number) * SECONDS_PER_HOUR)


def date_of_hour(number: int) -> date:
    """Return the UTC date of an epoch hour."""
    return date(1970, 1, 1) + timedelta(days=number // HOURS_PER_DAY)


def in_hours(column: str, hours: Collection[int]) -> Column:
    """Check whether `column` is in one of the epoch `hours`. The range enables data skipping."""
    start = min(hours) * SECONDS_PER_HOUR
    end = (max(hours) + 1) * SECONDS_PER_HOUR
    return expr(
        f"{column} >= timestamp_seconds({start}) and {column} < timestamp_seconds({end}) and"
        f" floor(unix_seconds({column}) / {SECONDS_PER_HOUR}) in ({', '.join(map(str, hours))})"
    )


def truncate_to_utc_hour(ts: Column | str) -> Column:
    """Truncate `ts` to the start of its UTC hour."""
    return hour_start(epoch_hour(ts))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def local_day(ts: Column | str, zone: str) -> Column:
    """Return the date of `ts` in `zone`, accounting for daylight saving time."""
    return utc_day(from_utc_timestamp(ts, zone))


def local_hour(ts: Column | str, zone: str) -> Column:
    """Return the hour of day (0-23) of `ts` in `zone`, accounting for daylight saving time."""
    return pmod(epoch_hour(from_utc_timestamp(ts, zone)), lit(HOURS_PER_DAY)).cast(
        "int"
    )


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift `ts` by a fixed duration, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(ts) + offset // timedelta(microseconds=1))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`, negative if `end` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format `ts` in UTC, like '2026-07-14 00:03:11', truncating fractional seconds."""
    since_epoch = unix_seconds(ts).cast("interval second")
    return (expr("timestamp_ntz '1970-01-01 00:00:00'") + since_epoch).cast("string")


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format `ts` like '2026-07-14T00:03:11+00:00', with six-digit microseconds if nonzero."""
    micros = pmod(unix_micros(ts), lit(MICROS_PER_SECOND))
    fraction = when(micros > 0, format_string(".%06d", micros)).otherwise("")
    return concat(
        translate(format_utc_timestamp(ts), " ", "T"), fraction, lit("+00:00")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse `format_iso_timestamp` output; return null for other formats and invalid dates."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp"))


def parse_http_date(text: Column) -> Column:
    """Read a date like 'Tue, 28 Jul 2026 07:03:23 GMT'; null for any other form.

    The weekday has to be a weekday but is not checked against the date.
    """
    without_weekday = concat(substring(text, 6, 20), lit("Z"))
    parsed = try_to_timestamp(without_weekday, lit("dd MMM yyyy HH:mm:ssX"))
    return when(text.rlike(_HTTP_DATE), parsed)
