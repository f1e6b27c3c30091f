"""UTC time labels and epoch-aligned windows as Column expressions.

Labels are computed from epoch arithmetic rather than ``date_format``, so they
are UTC whatever the session time zone is, and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Report grains and the label each one produces.
GRAINS = ("day", "hour", "minute")

#: Options of ``to_json`` that tell rows apart by NULLs and to the microsecond, whatever the session's time zone.
FULL_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_date(ts: Column) -> Column:
    """UTC calendar date (DATE) of a timestamp."""
    secs = F.unix_seconds(ts)
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_label_from_seconds(secs: Column, grain: str) -> Column:
    """Label of an epoch second: 'yyyy-MM-dd', 'yyyy-MM-dd HH', 'yyyy-MM-dd HH:mm'
    or, for grain 'second', 'yyyy-MM-dd HH:mm:ss'."""
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int")).cast("string")
    if grain == "day":
        return day
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    hour = F.concat(day, F.lit(" "), _two(F.floor(sod / 3600)))
    if grain == "hour":
        return hour
    minute = F.concat(hour, F.lit(":"), _two(F.floor(F.pmod(sod, F.lit(3600)) / 60)))
    if grain == "minute":
        return minute
    if grain == "second":
        return F.concat(minute, F.lit(":"), _two(F.pmod(sod, F.lit(60))))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return grain


def utc_label(ts: Column, grain: str) -> Column:
    """UTC bucket label of a timestamp at a report grain."""
    check_grain(grain)
    return utc_label_from_seconds(F.unix_seconds(ts), grain)


def window_start_seconds(ts: Column, seconds: int) -> Column:
    """Start (epoch seconds) of the epoch-aligned tumbling window holding ``ts``.

    Windows are [start, start + seconds), so sub-second parts of ``ts`` only
    matter through the floor.
    """
    micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(seconds * 1_000_000)) * F.lit(seconds)


def window_label(start_secs: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' label of a whole-second window bound."""
    return F.concat(utc_label_from_seconds(start_secs, "second"), F.lit(".000"))
