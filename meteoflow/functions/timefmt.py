"""Zone-free handling of local wall-clock text and timestamps.

Local times are the place's wall clock. They are parsed to TIMESTAMP_NTZ and never pass
through the session time zone, so a clock hour that a zone skips or repeats stays as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A local minute: yyyy-MM-dd, one space, hour 0-23 with one or two digits, ':', minute 00-59.
LOCAL_MINUTE_SHAPE = r"^\d{4}-\d{2}-\d{2} ([01]?\d|2[0-3]):[0-5]\d\z"
# A calendar date, optionally followed by a time of day with optional seconds.
LENIENT_LOCAL_SHAPE = r"^\d{4}-\d{2}-\d{2}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?\z"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000


def parse_local_minute(text: Column) -> Column:
    """Text of exactly one valid local minute -> TIMESTAMP_NTZ; anything else -> null."""
    return F.when(text.rlike(LOCAL_MINUTE_SHAPE), text.try_cast("timestamp_ntz"))


def date_of_text(text: Column) -> Column:
    """Date of the first ten characters when they are a valid yyyy-MM-dd date, else null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(DATE_SHAPE), head.try_cast("date"))


def lenient_local_date(text: Column) -> Column:
    """Local date of a date, or a date and time of day, with optional seconds; else null."""
    return F.when(text.rlike(LENIENT_LOCAL_SHAPE), F.substring(text, 1, 10).try_cast("date"))


def snapshot_path(date: Column, text: Column) -> Column:
    """`<yyyy-MM-dd>/<local time with ' ' -> '_' and ':' -> '-'>.parquet`; null if either is null."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("/"), F.translate(text, " :", "_-"), F.lit(".parquet"))


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 on the same wall clock (no zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)


def ntz_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00 on the same wall clock (no zone involved)."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), ts)


def ntz_from_micros(micros: Column) -> Column:
    """Inverse of `ntz_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def hour_of(ts: Column) -> Column:
    """Wall-clock timestamp truncated to the hour, still without zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))

