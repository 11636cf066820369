"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    substring,
    timestamp_seconds,
    trunc,
    try_to_date,
    try_to_timestamp,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"

# Regex replacements that fill in the missing time, seconds or time zone of a partial ISO timestamp.
_ISO_NORMALIZATION_RULES = {
    rf"^{_DATE_PATTERN}\z": "$0T00:00",
    rf"^{_DATE_PATTERN}[T ]\d{{2}}:\d{{2}}(?!:)": "$0:00",
    rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z": "$0Z",
}


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def instant(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return lit(as_utc(timestamp))


def make_load_id(run_time: datetime) -> str:
    """Build the load ID that tables record for a run."""
    return as_utc(run_time).strftime("%Y%m%dT%H%M%S%fZ")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(date: Column | str) -> Column:
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def month_sequence(start_month: Column | str, end_month: Column | str) -> Column:
    """Return the month start dates from `start_month` to `end_month`, inclusive."""
    return sequence(start_month, end_month, expr("INTERVAL '1' MONTH"))


def format_path_timestamp(timestamp: Column | str) -> Column:
    """The instant written so that it can be part of a path, like 2025-01-31T02_05_09Z."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return format_string(
        "%sT%02d_%02d_%02dZ", utc_date(timestamp).cast("string"), *time_parts
    )


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date; return null if invalid."""
    return try_to_date(regexp_extract(substring(text, 1, 10), _DATE_PATTERN, 0))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset; return null if invalid."""
    normalized = text
    for pattern, replacement in _ISO_NORMALIZATION_RULES.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    timestamp_pattern = rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"
    return coalesce(
        *(
            try_to_timestamp(regexp_extract(candidate, timestamp_pattern, 0))
            for candidate in (text, normalized)
        )
    )


def parse_strict_utc_timestamp(text: Column | str) -> Column:
    """A time written exactly like 2024-01-31T02:05:09Z; null for anything else."""
    return try_to_timestamp(
        regexp_extract(text, rf"^{_DATE_PATTERN}T\d{{2}}:\d{{2}}:\d{{2}}Z\z", 0)
    )
