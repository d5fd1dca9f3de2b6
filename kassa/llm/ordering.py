"""Sums over everything that comes earlier in an order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.storage import stored


def sum_before(df: DataFrame, group: str, order: list[str], weight: str, name: str) -> DataFrame:
    """Add ``name``: the total ``weight`` of the rows that precede a row within its ``group``.

    Rows are dealt to tasks by ranges of the order and stored with their place, so
    the order is fixed even if a task runs again.  Each range's total is then added to the
    ranges after it: one small row per range and group, which is what gets broadcast.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(tasks, group, *order).sortWithinPartitions(group, *order)
    placed = stored(ranged.select("*", F.monotonically_increasing_id().alias("_place"),
                                  F.spark_partition_id().alias("_range")), "ordered")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(group, "_range").agg(F.sum(weight).alias("_sum"))
    ranges = ranges.select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_ranges_before"))
    inside = Window.partitionBy(group, "_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.withColumn("_rows_before", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return rows.join(F.broadcast(ranges), [group, "_range"]).withColumn(
        name, F.col("_ranges_before") + F.col("_rows_before")).drop(
        "_place", "_range", "_ranges_before", "_rows_before")
