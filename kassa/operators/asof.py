"""As-of lookup of validity-interval rows (exchange rates in force).

A rate version holds on ``[valid_from, valid_to)``; a null ``valid_to`` is
open.  The version in force at ``t`` is, among the versions valid at ``t``,
the one with the latest ``valid_from`` (then the larger ``rate_id``).
Validity is tested *before* the latest version is chosen: when a newer
version has expired, an older open one applies again, so carrying the last
value forward would be wrong.

Every version is listed under each day that it covers, so that a fact row only
looks at the few versions of its own day, however long the history is.  All days from
the start of the newest version on share one list.  Facts meet these lists in an equi-join on
(pair, day).  The lists are counted beforehand: up to ``BROADCAST_ENTRIES`` they are
sent to every task and the facts stay where they are; a longer history
is shuffled by the same keys, and adaptive execution splits crowded days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ENTRIES = 500_000


def _versions() -> Column:
    """One group's versions as an array sorted newest first (valid_from, then rate_id)."""
    return F.sort_array(
        F.collect_list(F.struct(
            F.col("valid_from"), F.col("rate_id"), F.col("valid_to"), F.col("rate"))),
        asc=False,
    )


def in_force(versions: Column, ts: Column) -> Column:
    """The first version of a newest-first array that is valid at ``ts``."""
    valid = F.filter(versions, lambda v: (v["valid_from"] <= ts) & (v["valid_to"].isNull() | (v["valid_to"] > ts)))
    return F.try_element_at(valid, F.lit(1))


class RateBook:
    """Exchange-rate history prepared once for many as-of lookups."""

    def __init__(self, rates: DataFrame, broadcast_entries: int = BROADCAST_ENTRIES):
        rates = rates.select("rate_id", "from_currency", "to_currency", "rate", "valid_from", "valid_to")
        first = F.to_date("valid_from")
        self.last_day = rates.agg(F.max(first)).first()[0] or dt.date(1970, 1, 1)
        end = F.least(F.to_date("valid_to"), F.lit(self.last_day))
        valid = rates.filter(first <= end)
        self.entries = valid.agg(F.coalesce(F.sum(F.date_diff(end, first) + 1), F.lit(0))).first()[0]
        days = valid.withColumn("day", F.explode(F.sequence(first, end)))
        lists = days.groupBy("from_currency", "to_currency", "day").agg(_versions().alias("versions"))
        self.lists = F.broadcast(lists) if self.entries <= broadcast_entries else lists

    def attach(self, df: DataFrame, from_cur, to_cur, ts, name: str) -> DataFrame:
        """Add column ``name`` with the rate from ``from_cur`` to ``to_cur`` in force at ``ts``.

        ``from_cur``/``to_cur``/``ts`` are column names or Columns of ``df``.
        The result is null when no version is valid.
        """
        fc, tc, tt = (F.col(c) if isinstance(c, str) else c for c in (from_cur, to_cur, ts))
        tag = f"__{name}"
        keys = [f"{tag}_f", f"{tag}_t", f"{tag}_d"]
        right = self.lists.toDF(*keys, f"{tag}_v")
        base = df.withColumns({f"{tag}_f": fc, f"{tag}_t": tc, f"{tag}_ts": tt,
                               f"{tag}_d": F.least(F.to_date(tt), F.lit(self.last_day))})
        out = base.join(right, keys, "left").withColumn(name, in_force(F.col(f"{tag}_v"), F.col(f"{tag}_ts"))["rate"])
        return out.drop(*keys, f"{tag}_ts", f"{tag}_v")
