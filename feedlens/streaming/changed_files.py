"""Continuous loading that takes a file again after it was overwritten.

A file is due when the raw table holds no line of it, or only lines of an older
version.  A ledger keeps the newest loaded version of every file; it is brought
up to date from the raw table itself, so a run that stopped anywhere leaves
nothing out and loads nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.session import store
from feedlens.sources.files import (_fs, list_log_files, load_id_base, number_rows, numbered_folders, read_latest_snapshot,
                                    read_logs, read_raw_table, write_load, write_snapshot)
from feedlens.sources.tables import utc_datetime

VERSION = "source_file string, file_time timestamp"


def loaded_versions(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """(source_file, file_time): the newest loaded version of every file.

    Only loads that the ledger does not cover yet are read from the raw table.
    """
    covered = numbered_folders(spark, ledger_path, "snapshot")
    known = read_latest_snapshot(spark, ledger_path) if covered else spark.createDataFrame([], VERSION)
    fs, path = _fs(spark, table_path)
    if fs.exists(path):
        later = read_raw_table(spark, table_path).where(F.col("load") > (covered[-1] if covered else -1))
        known = known.unionByName(later.select("source_file", "file_time"))
    return known.groupBy("source_file").agg(F.max("file_time").alias("file_time"))


def due_files(listing: DataFrame, loaded: DataFrame) -> DataFrame:
    """(object_name, created, reload) of listed files that are new or newer than loaded."""
    reload = F.col("source_file").isNotNull()
    return (listing.join(loaded, F.col("object_name") == F.col("source_file"), "left")
            .where(~reload | (F.col("created") > F.col("file_time")))
            .select("object_name", "created", reload.alias("reload")))


def load_changed_files(spark: SparkSession, prefix: str, table_path: str, ledger_path: str,
                       listing: DataFrame | None = None) -> DataFrame:
    """Appends every due file below ``prefix`` to the raw table, whole and as
    one load; returns (data, source_file, file_time, reload) of the new rows.

    ``listing`` (object_name, created) stands in for the files' own times.
    Rows of earlier versions stay.  A file that changes while it is read is
    due again in the next run.  One run at a time may write the table.
    """
    loaded = store(loaded_versions(spark, table_path, ledger_path), "loaded-files")
    listed = listing if listing is not None else list_log_files(spark, prefix)
    due = store(due_files(listed.select("object_name", "created"), loaded), "due-files")
    oldest = due.agg(F.unix_micros(F.min("created"))).first()[0]
    load = _next_load(spark, table_path)
    if oldest is not None:
        # The reader skips files from before that second unopened.
        lines = read_logs(spark, prefix, listing=due, modified_after=utc_datetime(oldest - 1_000_000))
        write_load(number_rows(lines, load_id_base(load)).withColumn("ingested_at", F.current_timestamp()), table_path, load)
        # Files without a line leave no trace in the raw table.
        versions = loaded.unionByName(due.select(F.col("object_name").alias("source_file"), F.col("created").alias("file_time")))
        write_snapshot(versions.groupBy("source_file").agg(F.max("file_time").alias("file_time")), ledger_path, load)
    new = read_raw_table(spark, table_path).where(F.col("load") >= load)
    return (new.join(due.select(F.col("object_name").alias("source_file"), "reload"), "source_file")
            .select("data", "source_file", "file_time", "reload"))


def _next_load(spark: SparkSession, table_path: str) -> int:
    fs, path = _fs(spark, table_path)
    fs.mkdirs(path)
    return max(numbered_folders(spark, table_path, "load"), default=-1) + 1


def ingest_changes(spark: SparkSession, prefix: str, table_path: str, ledger_path: str, checkpoint: str,
                   every: str = "1 minute") -> StreamingQuery:
    """Keeps the raw table current with new and overwritten files below ``prefix``.

    The stream is only the clock; what is due follows from the files.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def load(_: DataFrame, __: int) -> None:
        load_changed_files(spark, prefix, table_path, ledger_path)

    return (ticks.writeStream.foreachBatch(load)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())
