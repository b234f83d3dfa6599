"""Type tests over ``VARIANT`` values parsed from JSON documents.

Feed documents are loosely typed (a count may arrive as ``7``, ``"7"`` or
``7.0``), so they are parsed as variants and each field is checked against
its declared type before it is cast. A missing member is SQL null; a JSON
``null`` is a variant null (type ``VOID``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def member(v: Column, key: str) -> Column:
    """The member ``key`` of an object (SQL null when absent or not an object)."""
    escaped = key.replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_missing(v: Column) -> Column:
    """Absent or JSON null."""
    return v.isNull() | _true(F.is_variant_null(v))


def is_text(v: Column) -> Column:
    return _true(vtype(v) == "STRING")


def is_bool(v: Column) -> Column:
    return _true(vtype(v) == "BOOLEAN")


def is_number(v: Column) -> Column:
    return _true(vtype(v).rlike(_NUMBER_TYPES))


def is_object(v: Column) -> Column:
    """A JSON object. Tested by a cast to an empty struct, which looks at the
    value's type only (no schema of a large document is built)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def as_array(v: Column) -> Column:
    """The value as an array of variants, or null when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_array(v: Column) -> Column:
    return as_array(v).isNotNull()


def text(v: Column) -> Column:
    return F.when(is_text(v), F.try_variant_get(v, "$", "string"))


def number(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def boolean(v: Column) -> Column:
    return F.when(is_bool(v), F.try_variant_get(v, "$", "boolean"))


def is_integer_text(t: Column) -> Column:
    """Digits with an optional sign that fit a 64-bit integer."""
    return _true(t.rlike(_INTEGER_TEXT)) & t.try_cast("bigint").isNotNull()


def is_integral(v: Column) -> Column:
    """An integral number (``7`` or ``7.0``) or integer text (``"7"``)."""
    as_long = F.try_variant_get(v, "$", "bigint")
    numeric_ok = is_number(v) & _true(F.try_variant_get(v, "$", "double") == as_long.cast("double"))
    text_ok = is_text(v) & is_integer_text(F.try_variant_get(v, "$", "string"))
    return numeric_ok | text_ok


def integer(v: Column) -> Column:
    """The integer value when :func:`is_integral`, else null."""
    return F.when(is_integral(v), F.when(is_number(v), F.try_variant_get(v, "$", "bigint"))
                  .otherwise(F.try_variant_get(v, "$", "string").try_cast("bigint")))


def is_text_list(v: Column) -> Column:
    arr = as_array(v)
    return arr.isNotNull() & _true(F.forall(arr, lambda x: is_text(x)))


def text_list(v: Column) -> Column:
    return F.when(is_text_list(v), F.try_variant_get(v, "$", "array<string>"))


def value_text(v: Column) -> Column:
    """Text of a scalar JSON value: ``20`` and ``"20"`` both give ``'20'``."""
    return F.when(~is_missing(v), F.try_variant_get(v, "$", "string"))


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first failing check, or null when all pass."""
    out = F.lit(None).cast("string")
    for ok, label in reversed(checks):
        out = F.when(~_true(ok), F.lit(label)).otherwise(out)
    return out
