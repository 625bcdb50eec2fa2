"""Time arithmetic on UTC instants, in whole microseconds."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}

SIX_HOURS = "6 hours"
# Text layouts of the window reports: file-name stamp and printed bounds.
FILE_STAMP = "yyyyMMdd_HHmm"
BOUND_TEXT = "yyyy-MM-dd HH:mm:ss+00:00"


def duration_us(duration) -> int:
    """'6 hours', '10 minutes', '90 seconds' or a number of seconds -> micros."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-z]+?)s?\s*", str(duration).lower())
    if not m or m.group(2) not in MICROS:
        raise ValueError(f"unrecognised duration: {duration!r}")
    return int(round(float(m.group(1)) * MICROS[m.group(2)]))


def instant(value) -> datetime | None:
    """Parse a bound given as datetime or ISO text; naive values are UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def floor_to(ts: Column, step_us: int) -> Column:
    """Start of the half-open bucket of length ``step_us`` holding ``ts``,
    aligned to 1970-01-01 00:00 UTC.  Null stays null."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def plus_us(ts: Column, step_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(step_us))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_text(ts: Column, pattern: str) -> Column:
    """Render an instant as UTC wall-clock text whatever the session zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def timestamp_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]


def as_micros(df: DataFrame, columns: list[str]) -> DataFrame:
    """Timestamps as microseconds, for functions on pandas frames: pandas has
    no dates after the year 2262."""
    return df.withColumns({c: F.unix_micros(F.col(c)) for c in columns})


def from_micros(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.timestamp_micros(F.col(c)) for c in columns})
