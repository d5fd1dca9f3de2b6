"""Sinks: typed tables, stored reports and restart markers.

Jobs never overwrite a path that their own plan reads.  A stage that must
survive restarts writes its output to a fixed path under the job's run
folder and then a one-row marker table; a restarted run skips stages whose
marker is present and otherwise rewrites the stage from its inputs, so the
outcome is the same as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

MARKER_SCHEMA = "stage string, rows long"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, optionally partitioned by columns and sorted within files.

    Tasks take ranges of the partition and sort columns together, so a crowded
    partition is spread over several tasks and files.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(sort_within or []))
    if sort_within:
        df = df.sortWithinPartitions(*((partition_by or []) + sort_within))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Swap exactly those partitions of the table at ``path`` that ``rows`` has rows for.

    The new files are written aside and moved into place when all are complete; other partitions keep theirs.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize(build: Callable[[], DataFrame], path: str, with_data: bool = True) -> DataFrame | None:
    """Store a report at ``path`` and return it read back.

    A refresh is simply another call: the report is recomputed from its
    inputs and replaces the stored copy.  ``with_data=False`` defines the
    report without populating it, so nothing is written and nothing can be
    read until the first refresh.
    """
    if not with_data:
        return None
    df = build()
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def is_done(spark: SparkSession, marker: str) -> bool:
    """True when the stage marker at ``marker`` was fully written."""
    try:
        return spark.read.schema(MARKER_SCHEMA).parquet(marker).count() == 1
    except AnalysisException:
        return False


def mark_done(spark: SparkSession, marker: str, stage: str, rows: int) -> None:
    spark.createDataFrame([(stage, int(rows))], MARKER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(marker)


def run_stage(spark: SparkSession, folder: str, stage: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``build()`` to ``folder/stage`` once; later calls read the stored copy.

    If a previous attempt stopped part-way, the stage has no marker and is
    rewritten from its inputs (``build`` must be deterministic).
    """
    path, marker = f"{folder}/{stage}", f"{folder}/_done/{stage}"
    if not is_done(spark, marker):
        df = build()
        write_table(df, path, partition_by, sort_within)
        rows = spark.read.parquet(path).count()
        mark_done(spark, marker, stage, rows)
    return spark.read.parquet(path)
