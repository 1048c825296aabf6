"""Grouping keys, event-time windows and export file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The live jobs' window: 4 minutes, in milliseconds.
WINDOW_MS = 240_000
# First and last millisecond that a timestamp can stand for: years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999
# Placeholder key of readings without a user id.
UNKNOWN_KEY = "unknown"
# Name of the dimension file that sits among the export files and is never an export.
DIMENSION_FILE = "household-information.csv"


def household_key(user_id: Column | str = "user_id") -> Column:
    """The grouping key: the id, or 'unknown' when it is null. An empty id stays empty."""
    return F.coalesce(F.col(user_id) if isinstance(user_id, str) else user_id,
                      F.lit(UNKNOWN_KEY))


def window_start_ms(ts_ms: Column | str = "ts_ms", size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts_ms`` (rounds down); null
    when the start lies below the 64-bit range."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.try_subtract(ts, F.pmod(ts, F.lit(size_ms).cast("long")))


def window_end_ms(start_ms: Column | str = "window_start_ms", size_ms: int = WINDOW_MS) -> Column:
    """End of the window that starts at ``start_ms``; null beyond the 64-bit range."""
    start = F.col(start_ms) if isinstance(start_ms, str) else start_ms
    return F.try_add(start, F.lit(size_ms).cast("long"))


def millis_to_timestamp(ts_ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (millisecond precision); null outside the years
    1 to 9999, which timestamps cover."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.when(ts.between(FIRST_MS, LAST_MS), F.timestamp_millis(ts))


def timestamp_to_millis(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, truncated."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def utc_day(ts_ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.date_from_unix_date(F.floor(ts / F.lit(86_400_000)).cast("int"))


def utc_hour(ts_ms: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.pmod(F.floor(ts / F.lit(3_600_000)), F.lit(24)).cast("int")


def accepted_export(file_name: Column | str = "file_name") -> Column:
    """True for files the preparation reads: names ending in '.csv' (case-sensitive),
    other than the household dimension file."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return name.endswith(".csv") & (name != DIMENSION_FILE)


def user_id_from_file(file_name: Column | str = "file_name") -> Column:
    """The household id of an accepted export file: its name without '.csv'."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(accepted_export(name), name.substr(F.lit(1), F.char_length(name) - 4))


# An ISO 8601 local date-time: date, 'T' or a blank, time, optional fraction, no offset.
ISO_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def parse_iso_datetime(text: Column | str) -> Column:
    """The date text of an export read as a UTC date-time; null when it is not in the
    ISO 8601 form or names no real instant (the row is then quarantined)."""
    t = F.col(text) if isinstance(text, str) else text
    as_utc = F.concat(F.regexp_replace(t, "T", " "), F.lit("Z"))
    return F.when(t.rlike(ISO_DATETIME), as_utc.try_cast("timestamp"))
