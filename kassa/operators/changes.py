"""Bulk table changes on immutable Parquet tables.

Parquet tables cannot be updated in place, so every change returns a
``Change``: the new table (to be written to a new location) and the rows it
touched, which is what ``RETURNING`` would give.  Predicates follow SQL:
an unknown (null) predicate neither updates nor deletes a row, and
right-hand sides of an update read the old values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Change:
    table: DataFrame
    affected: DataFrame


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def update_where(t: DataFrame, sets: dict[str, Column], where: Column | None = None) -> Change:
    """Set columns on rows where ``where`` is true; ``affected`` has old_<col> and the new row."""
    hit = _true(where) if where is not None else F.lit(True)
    tagged = t.withColumn("_hit", hit)
    new_cols = [F.when(F.col("_hit"), sets[c].cast(t.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                if c in sets else F.col(c) for c in t.columns]
    olds = [F.col(c).alias(f"old_{c}") for c in sets]
    out = tagged.select(*new_cols, *olds, "_hit")
    return Change(out.select(*t.columns), out.filter(F.col("_hit")).drop("_hit"))


def delete_where(t: DataFrame, where: Column) -> Change:
    """Remove rows where ``where`` is true; unknown keeps the row."""
    hit = _true(where)
    return Change(t.filter(~hit), t.filter(hit))


def insert_rows(t: DataFrame, rows: DataFrame) -> Change:
    """Append rows (missing columns null), typed like ``t``."""
    aligned = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t.schema[c].dataType).alias(c)
                            for c in t.columns])
    return Change(t.unionByName(aligned), aligned)


def upsert(t: DataFrame, rows: DataFrame, key: str) -> Change:
    """Replace rows whose key appears in ``rows`` and add the others (a MERGE by key).

    Applying the same rows again leaves the table unchanged.
    """
    aligned = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t.schema[c].dataType).alias(c)
                            for c in t.columns])
    kept = t.join(aligned.select(key), key, "left_anti")
    return Change(kept.unionByName(aligned), aligned)
