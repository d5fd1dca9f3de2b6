"""Deletes along declared foreign keys, some cascading and some restricting.

Every reference between records becomes one narrow link from the record that holds it to
the record it names, whatever their tables.  A delete then asks two questions of these
links.  Which records go with the requested ones, because a cascading reference names them?
And which must stay, because a remaining record names them, together with all they name
themselves?  Requested records that would take such a record with them are given up, and
the first question is asked again, until no remaining record names a deleted one.  The result is
the largest set of requested records that can go; records that only name
each other, or themselves, go together.

Defined results: rows that agree in their table's key are one record, and stay or go together.  A
reference with a null in it names nothing, and neither does one to an unknown record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.session import checkpointed


@dataclass(frozen=True)
class Reference:
    """``columns`` of table ``child`` hold the key of table ``parent``, and what happens when that is deleted."""
    child: str
    columns: tuple[str, ...]
    parent: str
    cascade: bool = False


@dataclass
class Deletion:
    """What became of the tables, and of each record: (table_name, key, requested, outcome, n_blockers)."""
    tables: dict[str, DataFrame]
    records: DataFrame


def _record(table: str, columns: tuple[str, ...]) -> Column:
    """A record's table and key as one value."""
    return F.array(F.lit(table), *[F.col(c).cast("string") for c in columns])


def _links(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]], references: list[Reference]) -> DataFrame:
    """(child, parent, cascade) for every reference that is not null, repeats once."""
    links = None
    for ref in references:
        types = dict(tables[ref.parent].dtypes)
        named = tables[ref.child].dropna(subset=list(ref.columns))
        held = F.array(F.lit(ref.parent), *[F.col(c).cast(types[key]).cast("string")
                                            for c, key in zip(ref.columns, keys[ref.parent], strict=True)])
        part = named.select(_record(ref.child, keys[ref.child]).alias("child"), held.alias("parent"),
                            F.lit(ref.cascade).alias("cascade"))
        links = part if links is None else links.unionByName(part)
    return links.groupBy("child", "parent").agg(F.max("cascade").alias("cascade"), F.min("cascade").alias("only_cascade"))


def reached(start: DataFrame, links: DataFrame, patience: int = 4) -> DataFrame:
    """All records (``record``) that ``links`` (source, target) lead to from ``start``, which is included.

    Each round takes one more step.  After ``patience`` rounds the links are joined to themselves
    each time, so that a round covers twice the steps of the last, and a chain of thousands ends soon.
    """
    seen, rounds = checkpointed(start.select("record").distinct()), 0
    while True:
        ends = links.join(seen, links["source"] == seen["record"], "left_semi").select(F.col("target").alias("record"))
        new = checkpointed(ends.distinct().join(seen, "record", "left_anti"))
        if new.isEmpty():
            return seen
        seen, rounds = seen.unionByName(new), rounds + 1
        if rounds > patience:
            onward = links.select(F.col("source").alias("target"), F.col("target").alias("end"))
            links = checkpointed(links.join(onward, "target").select("source", F.col("end").alias("target")).distinct())


def delete_records(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]], references: list[Reference],
                   requested: dict[str, Column]) -> Deletion:
    """Delete the ``requested`` records (a condition for each table) as far as ``references`` allow.

    ``keys`` names the key columns of every table.  ``records`` has one row for each requested record and
    each one deleted with them; ``n_blockers`` counts the remaining records that name a blocked one.
    """
    links = checkpointed(_links(tables, keys, references))
    downward = links.filter("cascade").select(F.col("parent").alias("source"), F.col("child").alias("target"))
    wanted = None
    for name, condition in requested.items():
        part = tables[name].filter(condition).select(_record(name, keys[name]).alias("record"))
        wanted = part if wanted is None else wanted.unionByName(part)
    wanted = checkpointed(wanted.distinct())
    going = wanted
    while True:
        doomed = checkpointed(reached(going, downward, len(tables)))
        child = doomed.select(F.col("record").alias("child"), F.lit(True).alias("child_goes"))
        inward = links.join(doomed, links["parent"] == doomed["record"], "left_semi").join(child, "child", "left")
        inward = checkpointed(inward)
        held = inward.filter("child_goes is null").select(F.col("parent").alias("record"))
        if held.isEmpty():
            break
        upward = inward.filter("child_goes").select(F.col("child").alias("source"), F.col("parent").alias("target"))
        going = checkpointed(going.join(reached(held, upward, len(tables)), "record", "left_anti"))
    left = {name: df.join(doomed.filter(F.col("record")[0] == name), _record(name, keys[name]) == F.col("record"), "left_anti")
            for name, df in tables.items()}
    return Deletion(left, _outcomes(wanted, doomed, links))


def _outcomes(wanted: DataFrame, doomed: DataFrame, links: DataFrame) -> DataFrame:
    both = wanted.withColumn("requested", F.lit(True)).join(doomed.withColumn("gone", F.lit(True)), "record", "full")
    blocked = both.filter("gone is null")
    named = links.join(blocked, links["parent"] == blocked["record"]).select("record", "child")
    counts = named.join(doomed.select(F.col("record").alias("child")), "child", "left_anti").groupBy("record").agg(
        F.count(F.lit(1)).alias("n"))
    return both.join(counts, "record", "left").select(
        F.col("record")[0].alias("table_name"), F.slice("record", 2, F.size("record") - 1).alias("key"),
        F.coalesce("requested", F.lit(False)).alias("requested"),
        F.when(F.col("gone"), "deleted").otherwise("blocked").alias("outcome"), F.coalesce("n", F.lit(0)).alias("n_blockers"))
