"""Lenient parsing of the text columns that carry numbers, durations and dates.

All parsers are built from JVM-side expressions (regular expressions and
``try_cast``), so they stay inside whole-stage code generation and never throw
under ANSI mode: text that does not parse gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (Java's \s class).
_EDGE_SPACE = r"^\s+|\s+$"
# Optional sign and digits, then an optional fraction that is dropped.
_COUNT_SHAPE = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
_INTEGER_SHAPE = r"^[+-]?[0-9]+$"
_DECIMAL_SHAPE = r"^[+-]?[0-9]+\.[0-9]+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_count(c: Column) -> Column:
    """Scraped view-count text to BIGINT, leniently.

    White space is trimmed; an optional sign and digits may be followed by a
    point and digits, which are dropped (``"12.7"`` gives 12). Anything else,
    or a value beyond 64 bits, gives null.
    """
    whole = F.regexp_extract(strip_space(c), _COUNT_SHAPE, 1)
    return F.when(whole != "", whole.try_cast("bigint"))


def count_parse_outcome(c: Column) -> Column:
    """Classify a view-count text: null, integer, truncated, out_of_range or unparsable."""
    t = strip_space(c)
    whole = F.regexp_extract(t, _COUNT_SHAPE, 1)
    fits = whole.try_cast("bigint").isNotNull()
    return (F.when(c.isNull(), F.lit("null"))
            .when(t.rlike(_INTEGER_SHAPE) & fits, F.lit("integer"))
            .when(t.rlike(_DECIMAL_SHAPE) & fits, F.lit("truncated"))
            .when(t.rlike(_COUNT_SHAPE), F.lit("out_of_range"))
            .otherwise(F.lit("unparsable")))


def parse_duration_seconds(c: Column) -> Column:
    """Duration text to seconds: trimmed digits are seconds, ``m:ss``/``mm:ss`` minutes and seconds."""
    t = strip_space(c)
    seconds = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
    mm = F.regexp_extract(t, r"^([0-9]{1,2}):([0-9]{2})$", 1)
    ss = F.regexp_extract(t, r"^([0-9]{1,2}):([0-9]{2})$", 2)
    clock = F.when(mm != "", mm.cast("bigint") * 60 + ss.cast("bigint"))
    return F.coalesce(seconds, clock)


def publish_year(c: Column) -> Column:
    """The leading four-digit year of a publication text that starts ``YYYY-``; else null."""
    t = strip_space(c)
    y = F.regexp_extract(t, r"^([0-9]{4})-", 1)
    return F.when(y != "", y.cast("int"))


def fold_text(c: Column) -> Column:
    """Normal form for loose matching: surrounding white space removed, Unicode lower case."""
    return F.lower(strip_space(c))


def is_blank(c: Column) -> Column:
    """True for a non-null value that is empty or only white space."""
    return c.isNotNull() & (strip_space(c) == "")
