"""Local business time at a fixed UTC offset, computed from epoch microseconds.

Everything here is independent of the session time zone: an instant is moved by
the offset in microseconds, and days are whole multiples of 24 hours.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.config import LOCAL_OFFSET_HOURS
from parcelwise.functions.common import as_utc, col

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def local_day(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Date of the instant on the local clock (UTC + offset)."""
    shifted = F.unix_micros(col(ts)) + F.lit(offset_hours * HOUR_US)
    return F.date_from_unix_date(F.floor(shifted / F.lit(DAY_US)).cast("int"))


def day_start_utc(day: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """UTC instant of local midnight starting ``day``."""
    return F.timestamp_micros(F.unix_date(col(day)).cast("long") * F.lit(DAY_US) - F.lit(offset_hours * HOUR_US))


def local_day_bounds(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """struct(local_day, day_start, day_end): the half-open UTC range of the local day holding ``ts``."""
    d = local_day(ts, offset_hours)
    start = day_start_utc(d, offset_hours)
    return F.struct(d.alias("local_day"), start.alias("day_start"),
                    (start + F.expr("INTERVAL 24 HOURS")).alias("day_end"))


def local_wall_clock_text(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of the instant on the local clock."""
    shifted = F.unix_micros(col(ts)) + F.lit(offset_hours * HOUR_US)
    day = F.date_from_unix_date(F.floor(shifted / F.lit(DAY_US)).cast("int"))
    secs = F.floor(F.pmod(shifted, F.lit(DAY_US)) / F.lit(1_000_000)).cast("int")
    hms = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60)
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), hms)


def python_local_bounds(as_of: datetime, offset_hours: int = LOCAL_OFFSET_HOURS) -> tuple[datetime, datetime, int]:
    """UTC bounds of the local day holding ``as_of`` and the local hour, computed once on the driver.

    ``as_of`` is a run parameter, not data, so folding it here keeps the plans
    free of per-row clock arithmetic and lets the range filter reach the scan.
    """
    utc = as_utc(as_of)
    local = utc + timedelta(hours=offset_hours)
    midnight = local.replace(hour=0, minute=0, second=0, microsecond=0)
    start = midnight - timedelta(hours=offset_hours)
    return start, start + timedelta(days=1), local.hour


# Spanish month abbreviations printed on outbound labels, January first.
SPANISH_MONTHS = ("ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic")


def label_date(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """'dd/mon/yyyy' of the local day, with a Spanish month abbreviation."""
    d = local_day(ts, offset_hours)
    months = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.format_string("%02d/%s/%04d", F.dayofmonth(d), F.get(months, F.month(d) - 1), F.year(d))


def whole_days_between(later: Column, earlier: Column | str) -> Column:
    """Whole days in ``later - earlier``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(col(earlier))) / F.lit(DAY_US)).cast("int")


def iso_wall_clock(text: Column | str) -> Column:
    """First 19 characters of an ISO time ('yyyy-MM-ddTHH:mm:ss') as a wall-clock time; offset ignored."""
    return F.substring(col(text), 1, 19).try_cast("timestamp_ntz")


def parse_clock(text: Column | str, patterns: tuple[str, ...]) -> Column:
    """Wall-clock time from the first pattern that reads the text, else NULL."""
    out = F.lit(None).cast("timestamp_ntz")
    for p in reversed(patterns):
        out = F.coalesce(F.try_to_timestamp(col(text), F.lit(p)).cast("timestamp_ntz"), out)
    return out
