"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every entry point relies on: UTC session time (day and hour
# buckets are UTC), adaptive execution with skew-join splitting, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "feedlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the feedlens jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; calendar buckets in reports are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_few_tasks(spark: SparkSession) -> None:
    """Bounds the tasks that list and read folders of very many small files.

    By default up to 10,000 folders or files are listed in a task each, and a
    task reads no more than 32 small files.
    """
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * cores))
    spark.conf.set("spark.sql.files.maxPartitionNum", str(64 * cores))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    one gets a fresh local folder; on a cluster the setting is required,
    since executors must all reach the folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="feedlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_path(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    base = shared_dir(spark)
    return os.path.join(base.rstrip("/"), f"{label}-{uuid.uuid4().hex}")


def store(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and returns it as a stored table.

    Everything built on the result reads the files, so the work above is not
    repeated and a lost executor costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
