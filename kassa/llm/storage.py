"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kassa.session import run_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed() -> Iterator[None]:
    """Queries made and run inside leave no shuffle files behind; don't run their tables again outside."""
    conf = SparkSession.active().conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        conf.set(CLEAN_UP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back."""
    spark = df.sparkSession
    path = f"{run_dir(spark, 'corpus')}/{name}"
    with shuffles_removed():
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
