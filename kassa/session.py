"""Spark session settings and shared working folders.

Jobs that persist intermediate results (checkpoints, outcome tables, stream
state) put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a
test run) does :func:`shared_dir` pick a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "kassa",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Base folder for persisted intermediates, from ``spark.checkpoint.dir``.

    The setting is read from the session.  If it is unset, a fresh temporary
    folder is created and registered as the checkpoint folder, which is only
    appropriate for single-machine runs.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="kassa-")
        sc.setCheckpointDir(base)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/kassa-runs/{job}/{uuid.uuid4().hex}"


def resumable_dir(spark: SparkSession, job: str, inputs: list[DataFrame]) -> str:
    """The folder of the run of ``job`` on exactly these stored tables, the same whenever it is started again.

    It is named by the paths, sizes and times of the tables' files.  A stopped run so finds its finished
    stages, a finished one its results, and new input starts a new run.
    """
    files = [df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
             for df in inputs]
    marks = [str(f.agg(F.sum(F.xxhash64(*f.columns).cast("decimal(38,0)"))).first()[0]) for f in files]
    return f"{shared_dir(spark)}/kassa-runs/{job}/{hashlib.sha256(' '.join(marks).encode()).hexdigest()[:32]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``: store its rows in the shared folder and read them back.

    The files are columnar and compressed, so later steps read only the columns they need, and
    Spark knows how small a table is before it plans a join.  The rows may come back in other partitions.
    """
    path = run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
