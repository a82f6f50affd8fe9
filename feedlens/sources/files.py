"""Log files under an object-store prefix: listing, reading, raw-table loads.

Files are newline-delimited JSON, plain or gzip (chosen by the ``.gz``
extension, or by content where names cannot be trusted).  Lines are split on ``\\n`` only, so a trailing carriage return
stays part of the document; empty or white-space-only lines are dropped.

Raw-table layout: a parquet dataset whose loads are sub-folders
``load=<id>``.  A load is written to a staging folder and renamed into place,
so readers see a load completely or not at all, and a load whose folder
already exists is never written again.  That makes a re-run of the same load
id (after a crash) a no-op, which is what exactly-once ingest needs.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import ensure_few_tasks, store
from feedlens.sources.tables import utc_datetime

RAW_COLUMNS = ["doc_id", "data", "source_file", "file_time", "ingested_at"]
BLANK_LINE = r"^\s*$"
ID_BLOCK_BITS = 40
# Bytes of lines taken from a file at a time.
LINES_BYTES = 4_000_000
EPOCH = "1970-01-01 00:00:00"


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)


def object_name(file_path: Column, prefix: str) -> Column:
    """Path of a file relative to the parent of ``prefix`` (e.g. 'diag-logs/d/f.log')."""
    parent = _strip_scheme(prefix.rstrip("/")).rsplit("/", 1)[0] + "/"
    bare = F.regexp_replace(file_path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    pos = F.instr(bare, parent)
    return F.when(pos > 0, bare.substr(pos + F.lit(len(parent)), F.lit(1 << 30))).otherwise(bare)


def list_log_files(spark: SparkSession, prefix: str) -> DataFrame:
    """(object_name, created, size_bytes) of every file below ``prefix``.

    Only file metadata is read, never content.  Empty files are not listed.
    The file modification time stands in for the object creation time.
    """
    ensure_few_tasks(spark)
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(prefix).select("path", "modificationTime", "length"))
    return listing.select(object_name(F.col("path"), prefix).alias("object_name"),
                          F.col("modificationTime").alias("created"),
                          F.col("length").alias("size_bytes"))


def files_created_after(listing: DataFrame, since) -> DataFrame:
    """Listing rows created strictly after ``since``."""
    return listing.where(F.col("created") > F.lit(since).cast("timestamp"))


def _lines(reader_df: DataFrame, prefix: str) -> DataFrame:
    return (reader_df.where(~F.col("value").rlike(BLANK_LINE))
            .select(F.col("value").alias("data"),
                    object_name(F.col("_metadata.file_path"), prefix).alias("source_file"),
                    F.col("_metadata.file_modification_time").alias("file_time")))


def read_logs(spark: SparkSession, prefix: str, listing: DataFrame | None = None,
              modified_after=None) -> DataFrame:
    """One row per non-blank line of every file below ``prefix``:
    (data, source_file, file_time).

    ``listing`` (object_name, created), when given, supplies the creation
    time of each object as the object store reports it, in place of the
    file-system modification time, and limits the read to listed objects.
    ``modified_after`` skips files not modified after that time at listing
    time (whole seconds), before any file is opened.
    """
    ensure_few_tasks(spark)
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if modified_after is not None:
        reader = (reader.option("modifiedAfter", _whole_second(modified_after))
                  .option("timeZone", "UTC"))
    lines = _lines(reader.text(prefix), prefix)
    return lines if listing is None else _with_created(lines, listing)


GZIP_MARK = b"\x1f\x8b"


def _content_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, modificationTime, content) of files to one row per line."""
    for batch in batches:
        for path, time, content in zip(batch.column(0), batch.column(1), batch.column(2)):
            held = io.BytesIO(content.as_buffer())
            opened = gzip.GzipFile(fileobj=held) if content.as_buffer()[:2].to_pybytes() == GZIP_MARK else held
            while lines := opened.readlines(LINES_BYTES):
                text = pa.array([line.removesuffix(b"\n").decode("utf-8", "replace") for line in lines])
                yield pa.RecordBatch.from_arrays([text, pa.repeat(path, len(lines)), pa.repeat(time, len(lines))],
                                                 names=["data", "path", "file_time"])


def read_logs_by_content(spark: SparkSession, prefix: str, listing: DataFrame | None = None) -> DataFrame:
    """As :func:`read_logs`, but whether a file is gzip-compressed follows from
    its first bytes, whatever it is called.

    Each file is held in memory by one task, so this suits log files of a few
    megabytes, as the connector writes them.
    """
    ensure_few_tasks(spark)
    content = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix)
               .select("path", "modificationTime", "content"))
    lines = (content.mapInArrow(_content_lines, "data string, path string, file_time timestamp")
             .where(~F.col("data").rlike(BLANK_LINE))
             .select("data", object_name(F.col("path"), prefix).alias("source_file"), "file_time"))
    return lines if listing is None else _with_created(lines, listing)


def _with_created(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """``lines`` of listed objects, with their creation times."""
    return (lines.drop("file_time")
            .join(listing.select(F.col("object_name").alias("source_file"),
                                 F.col("created").alias("file_time")), "source_file")
            .select("data", "source_file", "file_time"))


def _whole_second(ts) -> str:
    import datetime as dt
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.strftime("%Y-%m-%dT%H:%M:%S")


def number_rows(lines: DataFrame, base: int) -> DataFrame:
    """Adds doc_id = base + 1, base + 2, ... in no particular order.

    The rows are stored once, so their numbers stay the same however often
    the result is read.  What is broadcast has one row per task.
    """
    stored = store(lines.withColumn("__id", F.monotonically_increasing_id()), "lines")
    # Upper bits: the task; lower 33 bits: the row's place in it.
    task = F.shiftright("__id", 33)
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy(task.alias("__task")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__task", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    place = F.col("__id").bitwiseAND(2 ** 33 - 1)
    return (stored.withColumn("__task", task).join(F.broadcast(offsets), "__task")
            .withColumn("doc_id", F.lit(base) + 1 + F.col("__before") + place).drop("__id", "__task", "__before"))


def load_id_base(load_id: int) -> int:
    """First doc_id of a load: each load owns a block of 2**40 ids."""
    return (load_id + 1) << ID_BLOCK_BITS


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def publish_once(spark: SparkSession, folder: str, name: str, write: Callable[[str], None]) -> bool:
    """Has ``write`` fill a staging folder and renames that to ``folder/name``.

    False, and nothing is written, if the name exists.  Readers see the result
    completely or not at all, and a repeated attempt adds nothing.
    """
    fs, target = _fs(spark, f"{folder.rstrip('/')}/{name}")
    if fs.exists(target):
        return False
    staging = f"{folder.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex}"
    write(staging)
    _, source = _fs(spark, staging)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"could not publish {name} in {folder}")
    return True


def write_load(raw_rows: DataFrame, table_path: str, load_id: int) -> bool:
    """Write one load of raw rows atomically; False if it was already there.

    ``raw_rows`` has the raw columns (doc_id, data, source_file, file_time,
    ingested_at).
    """
    return publish_once(raw_rows.sparkSession, table_path, f"load={load_id}",
                        raw_rows.select(*RAW_COLUMNS).write.parquet)


def write_snapshot(df: DataFrame, table_path: str, version: int) -> bool:
    """Publish ``df`` as snapshot ``version`` of a table; False if that
    snapshot already exists."""
    return publish_once(df.sparkSession, table_path, f"snapshot={version}", df.write.parquet)


def numbered_folders(spark: SparkSession, path: str, kind: str) -> list[int]:
    """The sorted numbers n of the folders ``kind``=n published under ``path``."""
    fs, folder = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{kind}="))


def read_latest_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest published snapshot of a table."""
    latest = numbered_folders(spark, table_path, "snapshot")[-1]
    return spark.read.parquet(f"{table_path.rstrip('/')}/snapshot={latest}")


def read_raw_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw table: every published load (staging folders are hidden)."""
    schema = ("doc_id BIGINT, data STRING, source_file STRING, file_time TIMESTAMP, "
              "ingested_at TIMESTAMP, load BIGINT")
    return spark.read.schema(schema).parquet(table_path)


def pending_as_lines(pending: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines of files not landed yet, as raw lines: (data, source_file,
    file_time, line_no); empty and white-space-only lines are dropped."""
    return (pending.where(~F.col("line").rlike(BLANK_LINE))
            .join(listing.select("object_name", "created"), "object_name")
            .select(F.col("line").alias("data"), F.col("object_name").alias("source_file"),
                    F.col("created").alias("file_time"), "line_no"))


def append_raw(existing: DataFrame, new_lines: DataFrame, table_path: str,
               load_id: int | None = None) -> DataFrame:
    """Append landed lines (data, source_file, file_time) to a raw table.

    New rows get doc_ids above the largest existing id and the load time as
    ingested_at.  Nothing is de-duplicated.  ``existing`` is the current raw
    table (it is only read, for its largest doc_id); the appended load is
    written under ``table_path``.  Returns the appended rows.
    """
    spark = new_lines.sparkSession
    top = existing.agg(F.max("doc_id")).first()[0] or 0
    load_id = load_id if load_id is not None else 0
    rows = number_rows(new_lines, top).withColumn("ingested_at", F.current_timestamp())
    write_load(rows, table_path, load_id)
    return spark.read.parquet(f"{table_path.rstrip('/')}/load={load_id}")


# --- cursor-driven ingest run ------------------------------------------------

CURSOR_SCHEMA = "last_processed_time TIMESTAMP, run BIGINT, next_doc_id BIGINT"


def read_cursor(spark: SparkSession, cursor_path: str):
    """(last_processed_time, next_doc_id) of the newest cursor version;
    (the epoch, 1) before the first run."""
    fs, p = _fs(spark, cursor_path)
    if not fs.exists(p):
        return utc_datetime(0), 1
    row = (spark.read.schema(CURSOR_SCHEMA).parquet(cursor_path)
           .orderBy(F.desc("run")).select(F.unix_micros("last_processed_time"), "next_doc_id")
           .first())
    return utc_datetime(row[0]), row[1]


def write_cursor(spark: SparkSession, cursor_path: str, when, run: int, next_doc_id: int) -> None:
    """Record a new cursor version (one row); earlier versions stay."""
    (spark.createDataFrame([(when, run, next_doc_id)], CURSOR_SCHEMA)
     .write.parquet(f"{cursor_path.rstrip('/')}/run={run}"))


def ingest_new_files(spark: SparkSession, prefix: str, table_path: str, cursor_path: str,
                     listing: DataFrame | None = None, since=None) -> DataFrame:
    """One scheduled ingest run, as a cursor-driven loader does it.

    Loads every file created strictly after the cursor (``since`` overrides
    it), oldest first, as one atomic load, then moves the cursor to the run
    time.  A file created at or before the cursor is never loaded, even if
    it was missed; see feedlens.streaming.ingest for loading that tracks
    files instead of times.  Row ids continue from the cursor's next_doc_id.
    Returns the appended rows.
    """
    import datetime as dt
    run_time = dt.datetime.now(dt.timezone.utc)
    stored_since, next_id = read_cursor(spark, cursor_path)
    since = since if since is not None else stored_since
    if listing is None:
        listing = list_log_files(spark, prefix)
    new_files = files_created_after(listing, since).select("object_name", "created")
    lines = read_logs(spark, prefix, listing=new_files, modified_after=since)
    run = int(run_time.timestamp() * 1000)
    rows = number_rows(lines, next_id - 1).withColumn(
        "ingested_at", F.lit(run_time).cast("timestamp"))
    write_load(rows, table_path, run)
    appended = spark.read.parquet(f"{table_path.rstrip('/')}/load={run}")
    top = appended.agg(F.max("doc_id")).first()[0]
    write_cursor(spark, cursor_path, run_time, run, (top + 1) if top is not None else next_id)
    return appended
