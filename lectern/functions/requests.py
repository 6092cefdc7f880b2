"""Validation of JSON request bodies, the rules every endpoint shares.

A body is parsed once into a VARIANT. Null or empty text means ``{}``; text
that is not a JSON object is ``malformed_json``. A required field is
*missing* when it is absent, JSON null, ``""``, ``0`` or ``false`` (the
"falsy" rule of the endpoints, under which ``"0"`` is present), and
*invalid* when it is an object or an array. Other scalars are used as text:
``123`` becomes ``"123"``.

The VARIANT type keeps the JSON type of each value, which is what tells ``0``
from ``"0"``; plain ``from_json`` with a string schema could not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Required body fields per endpoint, in checking order.
REQUIRED_FIELDS: dict[str, list[str]] = {
    "get_talks_by_tag": ["tag"],
    "get_watch_next_by_idx": ["id"],
    "get_all_tags": [],
    "login": ["email", "password"],
    "add_note": ["id", "video", "nota"],
}

#: Optional paging fields of a tag search and their defaults, in checking order.
PAGING_DEFAULTS: list[tuple[str, int]] = [("page", 1), ("doc_per_page", 10)]

_NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def body_variant(body: Column) -> Column:
    """Parse a body text into a VARIANT; null or empty text is ``{}``, bad JSON gives null.

    The parser stops after the first complete value and ignores what follows,
    so the body is parsed as the first element of an array that its own
    checksum ends: the checksum is only found there if the body is one value.
    """
    mark = F.md5(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == mark
    return F.when(body.isNull() | (body == ""), F.parse_json(F.lit("{}"))).when(
        whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_json_object(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")


def field(v: Column, name: str) -> Column:
    """The VARIANT value of a top-level field; SQL null when the field is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def value_kind(value: Column) -> Column:
    """The JSON type of a field value as Spark names it (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``)."""
    return F.schema_of_variant(value)


def is_structured(value: Column) -> Column:
    kind = value_kind(value)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def scalar_text(value: Column) -> Column:
    """A scalar value as text (``123`` is ``"123"``); null for absent, null, objects and arrays."""
    return F.when(~is_structured(value), F.try_variant_get(value, "$", "string"))


def field_parts(v: Column, name: str) -> list[Column]:
    """Columns ``_f_<name>`` (kind), ``_t_<name>`` (text), ``_n_<name>`` (number) and
    ``_l_<name>`` (integer) of one field, each evaluated once per row so that the checks
    built on them only compare plain values."""
    value = field(v, name)
    return [value_kind(value).alias(f"_f_{name}"),
            F.try_variant_get(value, "$", "string").alias(f"_t_{name}"),
            F.try_variant_get(value, "$", "double").alias(f"_n_{name}"),
            F.try_variant_get(value, "$", "bigint").alias(f"_l_{name}")]


def part_missing(name: str) -> Column:
    """Whether a field is absent (null kind), null, ``""``, numeric zero or ``false``."""
    kind, text, number = F.col(f"_f_{name}"), F.col(f"_t_{name}"), F.col(f"_n_{name}")
    return (kind.isNull() | (kind == "VOID") | ((kind == "STRING") & (text == ""))
            | (kind.rlike(_NUMERIC_KIND) & (number == 0)) | ((kind == "BOOLEAN") & (text == "false")))


def part_structured(name: str) -> Column:
    kind = F.col(f"_f_{name}")
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def part_text(name: str) -> Column:
    """:func:`scalar_text` over the columns of :func:`field_parts`."""
    return F.when(~part_structured(name), F.col(f"_t_{name}"))


def part_paging(name: str, default: int) -> tuple[Column, Column]:
    """``(value, ok)`` for ``page``/``doc_per_page``: absent, null or 0 give ``default``; a positive
    integer is used, one beyond 64 bits as the largest that fits; anything else is not ok."""
    kind, number, whole_value = F.col(f"_f_{name}"), F.col(f"_n_{name}"), F.col(f"_l_{name}")
    is_number = kind.rlike(_NUMERIC_KIND)
    defaulted = kind.isNull() | (kind == "VOID") | (is_number & (number == 0))
    whole = is_number & (number > 0) & (number % 1 == 0)
    resolved = F.when(defaulted, F.lit(default).cast("bigint")).when(
        whole, F.coalesce(whole_value, F.lit(2 ** 63 - 1)))
    return resolved, defaulted | whole


def first_error(checks: list[tuple[Column, str]]) -> Column:
    """The code of the first failing check, or null when all pass."""
    out = F.lit(None).cast("string")
    for failed, code in reversed(checks):
        out = F.when(failed, F.lit(code)).otherwise(out)
    return out
