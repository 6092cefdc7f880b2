"""Helpers for arrays of structs that are already nested (such as stored documents).

Jobs that build documents deduplicate and total on flat rows before nesting,
which is cheaper; these helpers serve inputs that arrive nested.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_by(arr: Column, field: str) -> Column:
    """Keep the first element for each value of ``field`` (nulls equal), in array order.
    Quadratic in the array length, so meant for bounded arrays."""
    return F.filter(arr, lambda x, i: ~F.exists(F.slice(arr, 1, i), lambda y: y[field].eqNullSafe(x[field])))


def sum_by(arr: Column, field: str) -> Column:
    """The BIGINT sum of ``field`` over the array, a null value adding 0; 0 for an empty array."""
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x[field].cast("bigint"), F.lit(0).cast("bigint")))
