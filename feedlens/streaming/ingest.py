"""Continuous, checkpointed loading of log files into the raw table.

The file stream source remembers every file it has handed out (in the
checkpoint), so each file is loaded once however often the job restarts and
whatever its timestamp, unlike a creation-time cursor.  Each micro-batch is
written as one atomic raw-table load named by its batch id; a batch re-run
after a crash finds its load already published and writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.session import ensure_few_tasks
from feedlens.sources.files import _lines, load_id_base, number_rows, write_load

# Files older than this relative to the newest seen are still loaded
# (the source's default would silently skip week-old late files).
MAX_FILE_AGE = "36500d"


def log_line_stream(spark: SparkSession, prefix: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming (data, source_file, file_time) of non-blank lines, files
    taken oldest first."""
    ensure_few_tasks(spark)
    reader = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE).option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader.text(prefix), prefix)


def raw_batch_loader(table_path: str, listing: DataFrame | None = None,
                     since=None) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function that appends one micro-batch as one load.

    ``listing`` (object_name, created) supplies object creation times;
    ``since`` skips files created at or before it.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if listing is not None:
            rows = (rows.drop("file_time")
                    .join(listing.select(F.col("object_name").alias("source_file"),
                                         F.col("created").alias("file_time")), "source_file"))
        if since is not None:
            rows = rows.where(F.col("file_time") > F.lit(since).cast("timestamp"))
        numbered = number_rows(rows.select("data", "source_file", "file_time"),
                               load_id_base(batch_id))
        write_load(numbered.withColumn("ingested_at", F.current_timestamp()),
                   table_path, batch_id)
    return load


def ingest_stream(spark: SparkSession, prefix: str, table_path: str, checkpoint: str,
                  every: str = "1 minute", available_now: bool = False,
                  listing: DataFrame | None = None, since=None,
                  max_files_per_trigger: int | None = None,
                  loader: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep the raw table at ``table_path`` current with the files under
    ``prefix``: one load per trigger (every minute by default), progress
    kept in ``checkpoint``.  ``available_now`` drains what is there and stops.
    """
    lines = log_line_stream(spark, prefix, max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(loader or raw_batch_loader(table_path, listing, since))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def ingest_once(spark: SparkSession, prefix: str, table_path: str, checkpoint: str,
                listing: DataFrame | None = None, since=None,
                max_files_per_trigger: int | None = None) -> None:
    """Load every file not loaded before, then stop (a scheduled run)."""
    q = ingest_stream(spark, prefix, table_path, checkpoint, available_now=True,
                      listing=listing, since=since, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
