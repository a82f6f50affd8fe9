"""Access to the stored tables of a feedback-log installation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_LOGS = "raw_logs"
BUCKET_OBJECTS = "bucket_objects"
PENDING_LINES = "pending_lines"
SERVICE_LOG = "service_log"
INGEST_CURSOR = "ingest_cursor"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def cursor_time(spark: SparkSession, data_dir: str):
    """The ingest cursor's last_processed_time as a Python datetime.

    The cursor table holds exactly one row, so reading it to the Spark driver is
    bounded regardless of data volume.
    """
    from pyspark.sql import functions as F
    row = read_table(spark, data_dir, INGEST_CURSOR).agg(
        F.unix_micros(F.max("last_processed_time"))).first()
    return utc_datetime(row[0]) if row and row[0] is not None else None


def utc_datetime(micros: int):
    """A timezone-aware UTC datetime from microseconds since the epoch."""
    import datetime as dt
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a streaming source: new parquet files are picked up
    as they are added.  A table stored as a single file is watched through
    its folder with a file-name filter."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
