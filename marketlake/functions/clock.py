"""Clock helpers: run windows, durations and date parts of local timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheduled runs happen every six hours, at 00:00, 06:00, 12:00 and 18:00 UTC.
RUN_WINDOW_HOURS = 6


def run_window(ts: Column, hours: int = RUN_WINDOW_HOURS) -> Column:
    """Start of the run window holding ``ts`` (floored to a multiple of ``hours``), as timestamp_ntz."""
    day = F.date_trunc("DAY", ts)
    offset = F.make_dt_interval(F.lit(0), (F.floor(F.hour(ts) / hours) * hours).cast("int"))
    return (day + offset).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` rounded half away from zero to whole seconds, as int."""
    micros = F.timestamp_diff("MICROSECOND", start, end).cast("decimal(20,0)")
    return F.round(micros / F.lit(1000000), 0).cast("int")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, rounded down, as bigint."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1000000)).cast("bigint")


def whole_hours_between(start: Column, end: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(3600 * 1000000)).cast("bigint")


def ntz(value) -> Column:
    """A literal timestamp without time zone."""
    return F.lit(value).cast("timestamp_ntz") if not isinstance(value, Column) else value.cast("timestamp_ntz")


def utc(value) -> Column:
    """A literal zone-aware timestamp (session zone UTC)."""
    col = value if isinstance(value, Column) else F.lit(value)
    return col.cast("timestamp_ntz").cast("timestamp")
