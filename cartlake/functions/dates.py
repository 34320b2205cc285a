"""Date and timestamp parsing, and UTC date arithmetic independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from cartlake.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"^\s*\d{4}-\d\d?-\d\d?(?:[T ]\d\d:\d\d[\d:.,Z+-]*)?\s*$"
_FULL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)$"
)
# Separators are optional. Capture groups: year, dash, month, day, hour, minute, seconds, zone.
_ISO_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*$"
)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day string with optional zero padding. Invalid dates and other formats return null."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC. Invalid or non-ISO strings return null.

    A plain cast would use the session time zone for strings without an offset and accept values such as
    `2025` or `10:30`, so abbreviated forms are normalized to the full format first.
    """
    text = as_column(text)

    def extract_group(group: int, default: str) -> Column:
        return regexp_replace(
            regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), "^$", default
        )

    date_part = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$3-$4T")
    time_part = concat_ws(
        ":",
        extract_group(5, "00"),
        extract_group(6, "00"),
        translate(extract_group(7, "00"), ",", "."),
    )
    expanded = concat(date_part, time_part, extract_group(8, "Z"))
    normalized = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), expanded
    )
    return normalized.try_cast("timestamp")


def epoch_period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: ColumnOrName) -> Column:
    return timestamp_seconds(
        epoch_period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: ColumnOrName) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed between two timestamps, rounded down."""
    return floor(micros_between(start, end) / MICROS_PER_SECOND)


def is_late(fetched_at: ColumnOrName, landed_at: ColumnOrName) -> Column:
    """Check whether a document landed more than an hour after it was fetched."""
    return micros_between(fetched_at, landed_at) > SECONDS_PER_HOUR * MICROS_PER_SECOND


def to_run_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a run date: its UTC date as a yyyyMMdd integer."""
    day = utc_day(timestamp)
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def run_date_start(run_date: int) -> datetime:
    """Return midnight UTC on the run date. Raises ValueError if it is not a valid yyyyMMdd date."""
    if not 10000101 <= run_date <= 99991231:
        raise ValueError(f"a run date is written yyyyMMdd, not {run_date}")
    return datetime.strptime(str(run_date), "%Y%m%d").replace(tzinfo=timezone.utc)
