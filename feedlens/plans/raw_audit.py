"""Audits of the raw document table and of the object-store listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.feedback import seconds_between, utc_day
from feedlens.functions.json_fields import TIME_PATH, event_time, json_scalar, with_document
from feedlens.operators.sequence import global_row_number
from feedlens.plans.details import detail_columns
from feedlens.session import store

INVALID_JSON = "invalid_json"
BAD_TIME = "bad_time"


def classify_documents(raw: DataFrame, payload_col: str = "data", keep_document: bool = False) -> DataFrame:
    """Adds ``problem``: 'invalid_json', 'bad_time' or NULL for a good row; with
    ``keep_document`` also ``__doc``, the parsed document."""
    parsed = with_document(raw, payload_col)
    problem = (F.when(F.col("__doc").isNull(), F.lit(INVALID_JSON))
               .when(event_time(F.col("__doc")).isNull(), F.lit(BAD_TIME)))
    classified = parsed.withColumn("problem", problem)
    return classified if keep_document else classified.drop("__doc")


def quarantine_bad_documents(raw: DataFrame, payload_col: str = "data") -> DataFrame:
    """Raw rows that are invalid JSON or carry no readable event time."""
    return (classify_documents(raw, payload_col).where(F.col("problem").isNotNull())
            .select("doc_id", "source_file", F.col("problem").alias("reason"),
                    F.col(payload_col).alias("data")))


def split_quarantine(raw: DataFrame, quarantine_path: str, payload_col: str = "data") -> DataFrame:
    """Write bad rows to a side table at ``quarantine_path`` (appending) and
    return the detail rows of the good ones, from one parse of all."""
    text = F.col(payload_col)
    classified = classify_documents(raw, payload_col, keep_document=True)
    parsed = store(classified.select(
        "doc_id", *detail_columns(F.col("__doc"), text), "problem",
        F.when(F.col("problem").isNotNull(), F.struct("source_file", text.alias("data"))).alias("bad")), "classified")
    (parsed.where(F.col("problem").isNotNull())
     .select("doc_id", "bad.source_file", F.col("problem").alias("reason"), "bad.data")
     .write.mode("append").parquet(quarantine_path))
    return parsed.where(F.col("problem").isNull()).drop("problem", "bad")


def accept_whole_files(new_files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Refuses each new file that has a bad line: invalid JSON, or a time that
    cannot be read (no time at all is not bad).

    ``lines`` has data, source_file, file_time and line_no.  Returns a report
    with one row per new file (accepted, rows to append, first bad line and
    its reason) and the lines of the accepted files.
    """
    document = F.col("__doc")
    unreadable = json_scalar(document, TIME_PATH).isNotNull() & event_time(document).isNull()
    reason = F.when(document.isNull(), F.lit(INVALID_JSON)).when(unreadable, F.lit(BAD_TIME))
    checked = store(with_document(lines, "data").select(*lines.columns, reason.alias("reason")), "checked-lines")
    found = (checked.groupBy(F.col("source_file").alias("object_name"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.min(F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason"))).alias("bad")))
    accepted = F.col("bad").isNull()
    report = store(new_files.select("object_name").join(found, "object_name", "left").select(
        "object_name", accepted.alias("accepted"),
        F.when(accepted, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n_rows"),
        F.col("bad.line_no").alias("bad_line_no"), F.col("bad.reason").alias("reason")), "file-report")
    refused = report.where(~F.col("accepted")).select(F.col("object_name").alias("source_file"))
    return report, checked.drop("reason").join(refused, "source_file", "left_anti").select(*lines.columns)


def duplicate_documents(raw: DataFrame) -> DataFrame:
    """Data strings stored two or more times.

    Rows are grouped by a hash, so only one text per repeated document is
    fetched afterwards.
    """
    repeated = (raw.groupBy(F.sha2("data", 256).alias("text_hash"))
                .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"),
                     F.min("doc_id").alias("first_doc_id"))
                .where(F.col("copies") >= 2).drop("text_hash"))
    texts = raw.select(F.col("doc_id").alias("first_doc_id"), "data")
    return repeated.join(texts, "first_doc_id").select("data", "copies", "files", "first_doc_id")


def file_load_audit(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct documents, invalid lines, load times."""
    c = classify_documents(raw)
    return (c.groupBy("source_file")
            .agg(F.max("file_time").alias("file_time"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("data").alias("distinct_docs"),
                 F.count_if(F.col("problem") == INVALID_JSON).alias("invalid_json"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at")))


def ingest_latency_by_day(raw: DataFrame) -> DataFrame:
    """Per UTC day of file_time: files, rows, mean and max load delay (s)."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("file_time")
    return (raw.groupBy(utc_day(F.col("file_time")).alias("day"))
            .agg(F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"),
                 (F.sum(delay) / F.count(delay) / F.lit(1_000_000.0)).alias("avg_delay_s"),
                 (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_s")))


def late_arrivals(details: DataFrame, threshold_seconds: float = 600) -> DataFrame:
    """Rows whose file was written more than the threshold after the event;
    ``details`` carry the file_time of their raw row."""
    lateness = F.unix_micros("file_time") - F.unix_micros("event_time")
    return (details.where(lateness > F.lit(int(threshold_seconds * 1_000_000)))
            .select("doc_id", "event_time", "file_time",
                    (lateness / F.lit(1_000_000.0)).alias("lateness_s"),
                    F.col("feedback").isNotNull().alias("is_vote")))


def ingest_progress(raw: DataFrame) -> DataFrame:
    """Newest landed file time (the epoch before any load) and files loaded."""
    return raw.agg(
        F.coalesce(F.max("file_time"), F.timestamp_seconds(F.lit(0))).alias("last_processed_time"),
        F.count_distinct("source_file").alias("files_loaded"))


def files_since(listing: DataFrame, since) -> DataFrame:
    """Objects created strictly after ``since``, numbered oldest first
    (ties by name): the work list of one ingest run."""
    new = (listing.where(F.col("created") > F.lit(since).cast("timestamp"))
           .select("object_name", "created", "size_bytes"))
    return (global_row_number(new, ["created", "object_name"], "load_order")
            .withColumn("load_order", F.col("load_order").cast("int")))


def files_missed_by_cursor(listing: DataFrame, raw: DataFrame, last_processed_time) -> DataFrame:
    """Non-empty objects at or before the cursor whose lines never loaded."""
    cursor = F.lit(last_processed_time).cast("timestamp")
    old = listing.where((F.col("size_bytes") > 0) & (F.col("created") <= cursor))
    loaded = raw.select(F.col("source_file").alias("object_name")).distinct()
    return (old.join(loaded, "object_name", "left_anti")
            .select("object_name", "created", "size_bytes",
                    seconds_between(cursor, F.col("created")).alias("gap_s")))


def overwritten_objects(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Objects whose listing time is later than the newest loaded file time."""
    loaded = raw.groupBy(F.col("source_file").alias("object_name")).agg(
        F.max("file_time").alias("loaded_file_time"), F.count(F.lit(1)).alias("raw_rows"))
    return (listing.join(loaded, "object_name")
            .where(F.col("created") > F.col("loaded_file_time"))
            .select("object_name", F.col("created").alias("listed_created"),
                    "loaded_file_time", "raw_rows"))
