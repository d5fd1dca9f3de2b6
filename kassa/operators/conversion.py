"""Typed columns from text and JSON, keeping what doesn't convert.

A cast that fails must not turn into a null that nobody notices.  Each conversion gives the
typed value and, when a value was there but has no counterpart in the column's type,
the name of the column with the raw text, so that the row can be quarantined and mended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.jsonx import field_kind, text_field

NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


@dataclass
class Converted:
    """A typed value and the text it came from; the text without a value is a failure."""
    value: Column
    raw: Column


def from_text(raw: Column, sql_type: str) -> Converted:
    """Text cast to ``sql_type``."""
    return Converted(raw.try_cast(sql_type), raw)


def decimal_from_json(variant: Column, key: str, precision: int, scale: int) -> Converted:
    """A JSON number, or a JSON string that holds a plain one, rounded half away from zero to ``scale`` places."""
    raw, kind = text_field(variant, key), field_kind(variant, key)
    number = kind.isin(*NUMBER_KINDS) | ((kind == "STRING") & raw.rlike(PLAIN_NUMBER))
    # whatever is too large for the wide type is too large for the column as well
    value = F.round(F.when(number, raw.try_cast("decimal(38,20)")), scale).try_cast(f"decimal({precision},{scale})")
    return Converted(value, F.when(kind != "VOID", F.coalesce(raw, kind)))


def convert(df: DataFrame, fields: dict[str, Converted]) -> DataFrame:
    """Add the typed ``fields`` and ``failed_values``, an array of (column, value) for each that didn't convert."""
    failed = [F.when(c.value.isNull() & c.raw.isNotNull(), F.struct(F.lit(name).alias("column"), c.raw.alias("value")))
              for name, c in fields.items()]
    return df.select("*", *[c.value.alias(name) for name, c in fields.items()],
                     F.array_compact(F.array(*failed)).alias("failed_values"))
