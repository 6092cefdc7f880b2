"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """A timestamp truncated to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    step = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step)).cast("bigint"))
