"""Found stretches of text, as the privacy and secret scans report them.

A span is a struct ``start, rank, kind, end``: code points from the start of
the text, end exclusive, and the rank of its kind among all kinds of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span by start, then rank, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_rank_below(spans: Column, rank: int) -> Column:
    return F.filter(spans, lambda s: s.rank < rank)


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
