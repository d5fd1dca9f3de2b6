"""Audit rows from two snapshots of a table: net inserts, updates and deletes.

A full outer join on the key compares whole rows with null-safe equality;
each changed key yields one audit row with the old and new row images as
JSON objects (null columns kept as JSON null).  Applying the rows to the
old snapshot gives the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(before: DataFrame, after: DataFrame, key: str, table_name: str, actor: str) -> DataFrame:
    cols = before.columns
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("_old"))
    a = after.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_new"))
    j = b.join(a, "_k", "full")
    action = F.when(F.col("_old").isNull(), "INSERT").when(F.col("_new").isNull(), "DELETE").when(
        ~F.col("_old").eqNullSafe(F.col("_new")), "UPDATE")
    j = j.withColumn("action", action).filter(F.col("action").isNotNull())
    opts = {"ignoreNullFields": "false"}
    return j.select(
        F.lit(table_name).alias("table_name"), F.col("_k").cast("long").alias("record_id"), "action",
        F.when(F.col("_old").isNotNull(), F.to_json("_old", opts)).alias("old_values"),
        F.when(F.col("_new").isNotNull(), F.to_json("_new", opts)).alias("new_values"),
        F.lit(actor).alias("changed_by"))
