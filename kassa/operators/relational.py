"""Relational building blocks whose SQL meaning is easy to get wrong in Spark.

* ``not_in``: SQL ``NOT IN (subquery)`` with three-valued logic.
* ``greater_than_any``: ``> ANY (subquery)``.
* ``orphans``: unmatched rows of both sides of a link, labelled by side.
* ``first_per_key``: ``DISTINCT ON`` (first row per key in an order).
* ``rank_within``: ``rank()`` inside groups, pre-aggregated so that heavily
  tied values cost one row each.
* ``case_bands``: first matching band wins; unknown falls to the default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def not_in(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows of ``df`` where ``col NOT IN (sub.sub_col)`` is true.

    A null ``col`` is unknown (dropped) unless ``sub`` is empty; a null in
    ``sub`` makes every comparison unknown, so no row survives; an empty
    ``sub`` keeps every row.  The two special cases come from one-row
    counts of ``sub`` (scalar subqueries), so the main work stays an equi
    anti-join that scales like any other shuffle or broadcast join.
    """
    keys = sub.select(F.col(sub_col).alias("_k"))
    n_all = keys.agg(F.count(F.lit(1))).scalar()
    n_known = keys.agg(F.count("_k")).scalar()
    kept = df.join(keys.filter(F.col("_k").isNotNull()).distinct(), df[col] == F.col("_k"), "left_anti")
    return kept.filter((n_all == 0) | ((n_known == n_all) & F.col(col).isNotNull()))


def greater_than_any(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows where ``col > ANY (sub.sub_col)``: greater than the smallest non-null value."""
    low = sub.agg(F.min(sub_col).alias("_low"))
    return df.filter(F.col(col) > low.scalar())


def orphans(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
            left_label: str, right_label: str) -> tuple[DataFrame, DataFrame]:
    """Rows of each side without a partner on the other (null keys never match)."""
    rk = right.select(F.col(right_key).alias("_rk")).filter(F.col("_rk").isNotNull()).distinct()
    lk = left.select(F.col(left_key).alias("_lk")).filter(F.col("_lk").isNotNull()).distinct()
    lonely_left = left.join(rk, left[left_key] == rk["_rk"], "left_anti")
    lonely_right = right.join(lk, right[right_key] == lk["_lk"], "left_anti")
    return lonely_left.withColumn("side", F.lit(left_label)), lonely_right.withColumn("side", F.lit(right_label))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as an aggregate.

    ``max_by`` over a struct is a plain aggregate, combined map-side, so a
    hot key never buffers its rows in one window partition.
    """
    others = [c for c in df.columns if c not in keys]
    rank_key = F.struct(*[F.col(c) for c in order])
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), rank_key).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, "_row.*")


def rank_within(df: DataFrame, keys: list[str], value: str, name: str, descending: bool = True,
                nulls_first: bool = False) -> DataFrame:
    """``rank()`` of ``value`` within ``keys``: ties share a rank and leave gaps.

    Rows are pre-aggregated to (keys, value, count) before the window, and
    the rank is joined back on (keys, value) with null-safe equality.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    col = F.col(value)
    if descending:
        order = col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    else:
        order = col.asc_nulls_first() if nulls_first else col.asc_nulls_last()
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(value).alias("_v"),
                          (F.coalesce(F.sum("_cnt").over(before), F.lit(0)) + 1).cast("int").alias(name))
    cond = df[value].eqNullSafe(ranks["_v"])
    for k in keys:
        cond = cond & df[k].eqNullSafe(ranks[f"_k_{k}"])
    return df.join(ranks, cond, "left").drop("_v", *[f"_k_{k}" for k in keys])


def case_bands(value: Column, bands: list[tuple], default: str) -> Column:
    """First band whose predicate holds; a null value matches none and takes ``default``.

    ``bands`` is a list of (predicate function, label), e.g.
    ``[(lambda v: v > 60000, "High"), (lambda v: v > 50000, "Medium")]``.
    """
    out = None
    for test, label in bands:
        cond = F.coalesce(test(value), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
