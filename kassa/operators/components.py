"""Groups of records that are linked by shared values, directly or through other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.session import checkpointed


def linked_groups(values: DataFrame) -> DataFrame:
    """(record, group) for every record in ``values`` (record, value); the group is its smallest record.

    Records that share a value belong together, and so do those linked through others.  In each round
    every group joins the first one that it shares a value with, and from then on counts as
    that one.  Groups are ordered by a hash, so that no long row of them waits for each other, and
    their number falls by a factor each time, whatever the length of the chains.
    A value that a third of all records share costs no more than others.
    """
    named = F.struct(F.xxhash64("record").alias("hash"), "record").alias("group")
    links = checkpointed(values.dropna().select(named, "value").distinct())
    groups = links.select("group.record", "group").distinct()
    while True:
        shared = links.groupBy("value").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least < most")
        joins = links.join(shared, "value").groupBy("group").agg(F.min("least").alias("into"))
        joins = checkpointed(joins.filter("into < group"))
        if joins.isEmpty():
            smallest = groups.groupBy("group").agg(F.min("record").alias("smallest"))
            return groups.join(smallest, "group").select("record", F.col("smallest").alias("group"))
        onward = joins.select(F.col("group").alias("into"), F.col("into").alias("further"))
        joins = checkpointed(joins.join(onward, "into", "left").select("group", F.coalesce("further", "into").alias("into")))

        def moved(df: DataFrame, column: str) -> DataFrame:
            return df.join(joins, "group", "left").select(F.coalesce("into", "group").alias("group"), column)

        groups = checkpointed(moved(groups, "record"))
        links = checkpointed(moved(links.join(shared, "value", "left_semi"), "value").distinct())
