"""JSON helpers over string columns, using Spark's Variant type.

A JSON document is stored as text.  ``try_parse_json`` turns it into a
Variant (null when the text is not valid JSON), and typed field reads go
through ``try_variant_get`` so that a number written as a JSON string still
reads by its value while a non-numeric value reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parsed(col) -> Column:
    """Variant of a JSON text, null when the text is not valid JSON."""
    return F.try_parse_json(_c(col))


def json_kind(variant: Column) -> Column:
    """Top-level kind of a parsed document: OBJECT, ARRAY, STRING, BIGINT, ..."""
    return F.regexp_extract(F.schema_of_variant(variant), r"^([A-Z_]+)", 1)


def is_object(variant: Column) -> Column:
    """True when the variant holds a JSON object (false for null)."""
    return F.coalesce(json_kind(variant) == F.lit("OBJECT"), F.lit(False))


def field(variant: Column, key: str) -> Column:
    """Field ``key`` of an object as a Variant (null when absent)."""
    return F.try_variant_get(variant, f"$.{key}", "variant")


def field_kind(variant: Column, key: str) -> Column:
    return json_kind(field(variant, key))


def string_field(variant: Column, key: str) -> Column:
    """Field as text only when it is a JSON string, else null."""
    value = F.try_variant_get(variant, f"$.{key}", "string")
    return F.when(field_kind(variant, key) == F.lit("STRING"), value)


def text_field(variant: Column, key: str) -> Column:
    """Field converted to text whatever its scalar type (JSON null gives null)."""
    return F.try_variant_get(variant, f"$.{key}", "string")


def typed_field(variant: Column, key: str, sql_type: str) -> Column:
    """Field cast to ``sql_type``; JSON strings holding a value cast by value."""
    return F.try_variant_get(variant, f"$.{key}", sql_type)


def contains_pairs(col, pairs: dict) -> Column:
    """Top-level containment of scalar key/value pairs, as JSON ``@>`` does.

    A pair matches only when the value has the same JSON kind: the string
    "1" does not match the number 1.  Unreadable JSON never matches.
    """
    v = parsed(col)
    cond = is_object(v)
    for key, value in pairs.items():
        if isinstance(value, bool):
            cond = cond & (field_kind(v, key) == "BOOLEAN") & (typed_field(v, key, "boolean") == F.lit(value))
        elif isinstance(value, str):
            cond = cond & (string_field(v, key) == F.lit(value))
        elif value is None:
            cond = cond & (field_kind(v, key) == "NULL")
        else:
            kind = field_kind(v, key)
            cond = cond & kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL") \
                & (typed_field(v, key, "decimal(38,10)") == F.lit(value).cast("decimal(38,10)"))
    return F.coalesce(cond, F.lit(False))


def to_json_object(*cols, keep_nulls: bool = True) -> Column:
    """JSON object text from named columns; nulls kept as JSON null."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*cols), options)
