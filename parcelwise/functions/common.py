"""Small column helpers used across the jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.config import SENTINELS


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_sentinel(c: Column | str, sentinels: Iterable[str] = SENTINELS) -> Column:
    """NULL when the trimmed text is one of the missing-value sentinels, else the text as stored."""
    c = col(c)
    return F.when(F.trim(c).isin(list(sentinels)), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def trim_space(c: Column | str) -> Column:
    """Text without surrounding white space of any kind (blanks, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def has_text(c: Column | str) -> Column:
    """Non-NULL and non-empty after trimming (never NULL itself)."""
    c = col(c)
    return c.isNotNull() & (F.trim(c) != "")


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """True when the text contains any of the words (case-sensitive); NULL text gives false."""
    c = col(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(c.contains(w), F.lit(False))
    return cond


def first_contained(c: Column | str, words: Iterable[str]) -> Column:
    """The first word (in the given order) that the text contains, else NULL."""
    c = col(c)
    out = F.lit(None).cast("string")
    for w in reversed(list(words)):
        out = F.when(F.coalesce(c.contains(w), F.lit(False)), F.lit(w)).otherwise(out)
    return out


def not_true(c: Column | str) -> Column:
    """False or NULL counts as not true."""
    return ~F.coalesce(col(c), F.lit(False))


def as_utc(ts: datetime) -> datetime:
    """Naive datetimes are read as UTC."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def ts_lit(ts: datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session and Python time zones."""
    micros = int(as_utc(ts).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros).cast("long"))


def bucket_of(c: str, buckets: int) -> Column:
    """Stable hash bucket of a key, by which tables with many keys are partitioned."""
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")
