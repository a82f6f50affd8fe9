"""Writing a diagnostic log stream as batched newline-delimited JSON files.

Rows are grouped by one-minute windows of arrival time (so every file spans
under 60 s of arrivals), and each window is written by one task with a per-file
record cap derived from the longest line, so no file exceeds the byte limit.
Works on a batch DataFrame or, through ``export_stream``, on every micro-batch
of a stream.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.session import ensure_few_tasks
from feedlens.sources.files import _fs, object_name, publish_once

BATCH_SECONDS = 60
BATCH_BYTES = 5000 * 1024
WINDOW = "window_start_s"
# Full files of one window that a task writes before others share the window.
FILES_PER_TASK = 16


def log_line(df: DataFrame) -> Column:
    """One JSON object per row: id, time, oracle{...}, data{...}; NULLs omitted."""
    return F.to_json(F.struct(F.col("log_id").alias("id"), "time", "oracle", "data"))


def export_logs(df: DataFrame, prefix: str, batch_seconds: int = BATCH_SECONDS,
                batch_bytes: int = BATCH_BYTES, time_col: str = "received_at") -> None:
    """Write ``df`` (service-log rows) as JSON-lines files under ``prefix``,
    each of one arrival window."""
    lines = df.select(
        (F.floor(F.unix_micros(F.col(time_col)) / F.lit(batch_seconds * 1_000_000))
         * F.lit(batch_seconds)).cast("long").alias(WINDOW),
        log_line(df).alias("value"))
    longest = lines.agg(F.max(F.octet_length("value"))).first()[0] or 1
    per_file = max(1, batch_bytes // (longest + 1))
    windows = _by_window(lines, per_file * FILES_PER_TASK)
    fs, folder = _fs(df.sparkSession, prefix)
    if fs.getUri().getScheme() == "file":
        fs.mkdirs(folder)
        _write_to_disk(windows, fs.makeQualified(folder).toUri().getPath(), per_file)
        return
    (windows.select(WINDOW, "value").write.mode("append").partitionBy(WINDOW)
     .option("maxRecordsPerFile", per_file).option("compression", "none")
     # Tasks put their own files in place, rather than the driver one after the other.
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").text(prefix))


def _write_to_disk(windows: DataFrame, folder: str, per_file: int) -> None:
    """Writes the files of a local or mounted disk directly: there, Spark's writer
    starts a process for every file and folder, which takes longer than the file.

    A repeated task writes the same files again, since its lines are sorted.
    """
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield pa.RecordBatch.from_pydict({"files": pa.array([write_windows(rows, folder, run, per_file)], pa.int64())})

    (windows.sortWithinPartitions(WINDOW, "_share", "value").select(WINDOW, "_share", "value")
     .mapInArrow(write, "files long").agg(F.sum("files")).collect())


def write_windows(rows: Iterable[tuple[int | None, int, str]], folder: str, run: str, per_file: int) -> int:
    """Writes sorted (window, share, line) as files of at most ``per_file`` lines,
    in a folder for each day; returns their number.  Names follow from ``run`` and
    the rows, and a file appears once it is complete."""
    files = 0
    for (window, share), group in groupby(rows, key=lambda row: row[:2]):
        day = os.path.join(folder, "undated" if window is None else f"day={window // 86400}")
        os.makedirs(day, exist_ok=True)
        lines = (row[2] for row in group)
        for part, some in enumerate(iter(lambda: list(islice(lines, per_file)), [])):
            name = f"{window}-{share}-{part}-{run}.log"
            hidden = os.path.join(day, f".{name}.{uuid.uuid4().hex}")
            with open(hidden, "w", encoding="utf-8", newline="") as file:
                file.writelines(f"{line}\n" for line in some)
            os.replace(hidden, os.path.join(day, name))
            files += 1
    return files


def _by_window(lines: DataFrame, most_rows: int) -> DataFrame:
    """``lines`` with each window in one task, so that it fills few files
    however scattered its rows arrive; windows of more than ``most_rows`` are
    shared out among tasks."""
    busy = (lines.groupBy(WINDOW).agg(F.ceil(F.count(F.lit(1)) / F.lit(most_rows)).alias("_shares"))
            .where(F.col("_shares") > 1).withColumnRenamed(WINDOW, "_busy"))
    share = F.coalesce(F.pmod(F.spark_partition_id(), F.col("_shares")), F.lit(0))
    # The cost lies in the number of files, not bytes, so the number of tasks is set here.
    tasks = 4 * lines.sparkSession.sparkContext.defaultParallelism
    return (lines.join(F.broadcast(busy), F.col(WINDOW).eqNullSafe(F.col("_busy")), "left")
            .withColumn("_share", share).repartition(tasks, WINDOW, "_share"))


def export_stream(stream: DataFrame, prefix: str, checkpoint: str,
                  every: str = f"{BATCH_SECONDS} seconds", available_now: bool = False,
                  time_col: str = "received_at") -> StreamingQuery:
    """Continuously export a log stream; each trigger writes its windows.

    A batch's files appear together in a folder of its own, so a batch that is
    repeated after a failure exports no line twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_once(batch.sparkSession, prefix, f"batch={batch_id}",
                     lambda folder: export_logs(batch, folder, time_col=time_col))
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_exported(spark: SparkSession, prefix: str) -> DataFrame:
    """(file_name, data) of every exported line."""
    ensure_few_tasks(spark)
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(prefix)
            .select(object_name(F.col("_metadata.file_path"), prefix).alias("file_name"),
                    F.col("value").alias("data")))
