"""Typed access to JSON text through Spark's VARIANT type.

A payload is parsed once with ``try_parse_json`` (invalid JSON gives NULL) and
fields are read with ``try_variant_get``. ``schema_of_variant`` tells a JSON
integer from a string, a decimal or an object, which the interpretation rules
depend on (a quoted ``"17"`` is not an integer update id).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column | str) -> Column:
    """JSON text -> VARIANT, NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def node(v: Column, path: str) -> Column:
    """The JSON value at ``path`` as a VARIANT (NULL when the path is absent)."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value: BIGINT, STRING, DOUBLE, DECIMAL(p,s), OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(json_type(v).isin(*INTEGER_TYPES), F.lit(False))


def is_true(v: Column) -> Column:
    """JSON boolean true (a string "true" does not count)."""
    return F.coalesce((json_type(v) == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"), F.lit(False))


def has_key(v: Column, path: str) -> Column:
    """The key exists, whatever its value (JSON null included)."""
    value = node(v, path)
    return value.isNotNull()


def integer_at(v: Column, path: str) -> Column:
    """BIGINT when the value at ``path`` is a JSON integer that fits, else NULL."""
    value = node(v, path)
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def string_at(v: Column, path: str) -> Column:
    """The unescaped string when the value at ``path`` is a JSON string, else NULL."""
    value = node(v, path)
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def epoch_seconds_at(v: Column, path: str) -> Column:
    """Epoch seconds given as a JSON integer or as a string of ASCII digits, else NULL."""
    value = node(v, path)
    as_text = F.try_variant_get(value, "$", "string")
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint")).when(
        is_string(value) & as_text.rlike("^[0-9]+$"), as_text.try_cast("bigint")
    )


def id_text_at(v: Column, path: str) -> Column:
    """An id as text: a JSON integer in plain decimal digits, a JSON string as it is."""
    value = node(v, path)
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint").cast("string")).when(
        is_string(value), F.try_variant_get(value, "$", "string")
    )


def to_text(v: Column) -> Column:
    """VARIANT -> JSON text."""
    return F.to_json(v)
