"""Time columns: strict ISO-8601 parsing, UTC formatting and UTC truncation.

Truncation and date helpers work on epoch microseconds, so they give UTC
buckets whatever the session time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylark.functions.core import bind

# YYYY-MM-DD, optionally 'T' HH:MM[:SS[.fraction]], then optionally Z or +HH:MM / -HH:MM.
ISO_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


_GROUPS = ",".join(f"${i}" for i in range(1, 9))


def parse_created_at(s: Column) -> Column:
    """ISO-8601 string to a UTC timestamp; null for anything malformed or invalid.

    A missing zone means UTC, a date alone means its midnight, a fraction is kept
    to the microsecond, and an offset is applied to give UTC. The pattern runs
    once per row: its eight groups are written out comma-separated and split.
    """
    groups = F.when(s.rlike(ISO_PATTERN), F.split(F.regexp_replace(s, ISO_PATTERN, _GROUPS), ",", -1))
    return bind(groups, _timestamp_from_groups)


def _timestamp_from_groups(g: Column) -> Column:
    def part(i: int) -> Column:
        return F.get(g, i)

    year, month, day = (part(i).try_cast("int") for i in (0, 1, 2))
    hour = F.when(part(3) == "", F.lit(0)).otherwise(part(3).try_cast("int"))
    minute = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("int"))
    sec_txt = F.when(part(5) == "", F.lit("00")).otherwise(part(5))
    frac = F.rpad(F.substring(part(6), 1, 6), 6, "0")
    seconds = F.concat(sec_txt, F.lit("."), frac).try_cast("decimal(8,6)")
    zone = part(7)
    signed = zone.rlike("^[+-]")
    off_sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    off_h = F.when(signed, F.substring(zone, 2, 2).try_cast("int")).otherwise(F.lit(0))
    off_m = F.when(signed, F.substring(zone, 5, 2).try_cast("int")).otherwise(F.lit(0))
    valid = g.isNotNull() & (sec_txt.try_cast("int") < 60) & (off_h < 24) & (off_m < 60)
    offset_us = off_sign * (off_h * 3600 + off_m * 60).cast("long") * F.lit(1_000_000)
    local_us = F.unix_micros(F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC")))
    return F.when(valid, F.timestamp_micros(local_us - offset_us))


def format_utc(ts: Column) -> Column:
    """Timestamp as YYYY-MM-DDTHH:MM:SSZ in UTC, fraction dropped."""
    return bind(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), _format_seconds)


def _format_seconds(secs: Column) -> Column:
    day = F.floor(secs / F.lit(86_400))
    sod = secs - day * F.lit(86_400)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.when(
        secs.isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.lit("T"),
            two(F.floor(sod / 3600)),
            F.lit(":"),
            two(F.floor(sod / 60) % 60),
            F.lit(":"),
            two(sod % 60),
            F.lit("Z"),
        ),
    )


def truncate_utc(ts: Column, unit_seconds: int) -> Column:
    """Start of the UTC bucket of the given length (minute = 60, hour = 3600)."""
    unit_us = unit_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(unit_us)) * F.lit(unit_us))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds(ts: Column) -> Column:
    """Whole epoch seconds, fraction dropped (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def to_instant(value) -> _dt.datetime:
    """A Python UTC datetime from an ISO string or datetime (naive means UTC)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def ts_literal(value) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    inst = to_instant(value)
    micros = int((inst - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))
