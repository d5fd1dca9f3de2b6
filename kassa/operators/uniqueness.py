"""Several unique keys enforced as if rows were inserted one at a time.

A row is accepted unless an accepted row before it shares one of its keys; a
rejected row claims none.  Keys that hold a null never collide.

Most conflicts are settled by rounds over all rows at once: a row that comes first on all of
its keys is accepted, and whoever shares a key with it is rejected, however many they are.
A round that leaves more than half of the open rows undecided has met chains, where each decision waits
for the one before.  Those rows are grouped by the keys they share, and every group is
settled in order by one pass of one task, which remembers the keys taken in that group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.components import linked_groups
from kassa.session import checkpointed


@dataclass
class UniqueKey:
    name: str
    cols: list[str]


def key_conflicts(rows: DataFrame, keys: list[UniqueKey], order: str, row_id: str,
                  existing: DataFrame | None = None) -> DataFrame:
    """(``row_id``, ``failed_keys``) of the rows that lose, with the names of all keys they lost on.

    ``row_id`` tells all rows apart and must not change when it is read again.  Rows are taken by
    ``order``, equal ones by ``row_id``.  Rows of ``existing``, with the same key columns, come first.
    """
    def claims(df: DataFrame, new: bool) -> DataFrame:
        place = F.struct(F.lit(new).alias("new"), F.col(order).alias("order"), F.col(row_id).alias("id"))
        held = [F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key.cols]),
                       F.to_json(F.array(*[F.col(c).cast("string") for c in key.cols]))).alias(f"key{i}")
                for i, key in enumerate(keys)]
        return df.select(place.alias("place"), *held)

    pool = claims(rows, True)
    if existing is not None:
        pool = checkpointed(claims(existing.withColumn(row_id, F.monotonically_increasing_id()), False)).unionByName(pool)
    columns = [f"key{i}" for i in range(len(keys))]
    if len(keys) == 1:
        first = pool.dropna(subset=["key0"]).groupBy("key0").agg(F.min("place").alias("first"))
        lost = pool.join(first, "key0").filter("place.new and place <> first")
        return lost.select(F.col("place.id").alias(row_id), F.array(F.lit(keys[0].name)).alias("failed_keys"))
    accepted = _accepted(pool, columns)
    lost = pool.filter("place.new").join(accepted.select("place"), "place", "left_anti")
    failed = []
    for key, column in zip(keys, columns):
        holder = accepted.select(column, F.col("place").alias(f"{column}_holder")).dropna(subset=[column])
        lost = lost.join(holder, column, "left")
        failed.append(F.when(F.col(f"{column}_holder") < F.col("place"), F.lit(key.name)))
    return lost.select(F.col("place.id").alias(row_id), F.array_compact(F.array(*failed)).alias("failed_keys"))


def _accepted(pool: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``pool`` (place, one column per key) that win."""
    won, n_before = [], None
    while True:
        judged, first = pool, F.lit(True)
        for column in columns:
            firsts = pool.dropna(subset=[column]).groupBy(column).agg(F.min("place").alias(f"{column}_first"))
            judged = judged.join(firsts, column, "left")
            first = first & (F.col(column).isNull() | (F.col(f"{column}_first") == F.col("place")))
        judged = checkpointed(judged.select("place", *columns, first.alias("first")))
        winners, rest = judged.filter("first").drop("first"), judged.filter("not first").drop("first")
        for column in columns:
            rest = rest.join(winners.select(column).dropna(), column, "left_anti")
        pool = checkpointed(rest)
        won.append(winners)
        n_open = pool.count()
        chains = n_before is not None and 2 * n_open > n_before
        if n_open and chains:
            won.append(_settled_in_order(pool, columns))
        if chains or not n_open:
            return reduce(DataFrame.unionByName, won)
        n_before = n_open


def _settled_in_order(pool: DataFrame, columns: list[str]) -> DataFrame:
    values = [pool.dropna(subset=[c]).select(F.col("place").alias("record"), F.xxhash64(F.lit(c), F.col(c)).alias("value"))
              for c in columns]
    shared = linked_groups(reduce(DataFrame.unionByName, values))
    grouped = pool.join(shared.withColumnRenamed("record", "place"), "place")
    numbered = grouped.select("place", F.to_json("group").alias("group"), *columns)
    sorted_rows = numbered.repartition("group").sortWithinPartitions("group", "place").select(
        "group", *columns, F.col("place.new").alias("new"), F.col("place.id").alias("id"))

    def settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, taken = None, set()
        for frame in frames:
            wins = []
            for group, *rest in frame[["group", *columns]].itertuples(index=False, name=None):
                if group != current:
                    current, taken = group, set()
                held = [(i, key) for i, key in enumerate(rest) if isinstance(key, str)]
                wins.append(taken.isdisjoint(held))
                if wins[-1]:
                    taken.update(held)
            yield frame.loc[wins, ["new", "id"]]

    winners = sorted_rows.mapInPandas(settle, "new boolean, id long")
    return checkpointed(pool.join(winners, (pool["place.new"] == winners["new"]) & (pool["place.id"] == winners["id"]),
                                  "left_semi"))
