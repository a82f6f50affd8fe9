"""Results kept current over the live, structured diagnostic stream.

The stream carries the same fields as the JSON documents, already typed as
structs.  Redelivered entries are identical rows, so a repeat bears the arrival
time of the first.  Entries land in a details table by day of arrival, and a
batch is compared with the log_ids of its own days there.  Each entry so counts
once however late its repeat comes, and no stream state grows with the ids seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.feedback import sentiment, utc_day
from feedlens.functions.json_fields import parse_event_time
from feedlens.sources.files import _fs, publish_once, write_snapshot

STREAM_DETAIL_COLUMNS = ["log_id", "received_at", "tenant_id", "compartment_id", "category",
                         "message", "ecid", "feedback", "feedback_category", "feedback_details",
                         "utterance", "datamodel_name", "user_id", "parent_ecid", "event_time"]

ARRIVAL_DAY = "received_day"
_LANDED = ", ".join([*(f"{c} {'timestamp' if c in ('received_at', 'event_time') else 'string'}" for c in STREAM_DETAIL_COLUMNS),
                     "snapshot bigint", f"{ARRIVAL_DAY} date"])


def _text(c):
    return F.when(c != F.lit(""), c)


def flatten_service_log(rows: DataFrame) -> DataFrame:
    """Typed detail rows from structured service-log entries (stream or batch)."""
    ad = "data.additionalDetails."
    return rows.select(
        "log_id", "received_at",
        _text(F.col("oracle.tenantid")).alias("tenant_id"),
        _text(F.col("oracle.compartmentid")).alias("compartment_id"),
        _text(F.col("data.category")).alias("category"),
        _text(F.col("data.message")).alias("message"),
        _text(F.col("data.ecid")).alias("ecid"),
        _text(F.col(ad + "feedback")).alias("feedback"),
        _text(F.col(ad + "feedbackCategory")).alias("feedback_category"),
        _text(F.col(ad + "feedbackDetails")).alias("feedback_details"),
        _text(F.col(ad + "utterance")).alias("utterance"),
        _text(F.col(ad + "datamodelName")).alias("datamodel_name"),
        _text(F.col(ad + "userId")).alias("user_id"),
        _text(F.col(ad + "parentEcid")).alias("parent_ecid"),
        parse_event_time(F.col("time")).alias("event_time"))


def read_details(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed entries, with the batch (snapshot) and arrival day of each."""
    fs, path = _fs(spark, table_path)
    fs.mkdirs(path)
    return spark.read.schema(_LANDED).parquet(table_path)


def details_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """The details table as a stream of entries, each once."""
    read_details(spark, table_path)
    return spark.readStream.schema(_LANDED).parquet(table_path).select(*STREAM_DETAIL_COLUMNS)


def land_details(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Adds the entries of one batch that have not landed before, in one step;
    a repeated batch adds nothing."""
    spark = batch.sparkSession
    day = F.coalesce(utc_day(F.col("received_at")), F.date_from_unix_date(F.lit(0)))
    rows = flatten_service_log(batch.dropDuplicates(["log_id"])).withColumn(ARRIVAL_DAY, day)
    days = [r[0] for r in rows.select(ARRIVAL_DAY).distinct().collect()]
    landed = (read_details(spark, table_path).where(F.col(ARRIVAL_DAY).isin(days) & (F.col("snapshot") < batch_id))
              .select(F.col("log_id").alias("_known")))
    new = rows.join(landed, F.col("log_id").eqNullSafe(F.col("_known")), "left_anti")
    publish_once(spark, table_path, f"snapshot={batch_id}", new.write.partitionBy(ARRIVAL_DAY).parquet)


def as_details(stream_details: DataFrame) -> DataFrame:
    """Stream detail rows in the log_details layout (log_id as doc_id text)."""
    return stream_details.select(F.col("log_id").alias("doc_id"), *[
        c for c in STREAM_DETAIL_COLUMNS if c not in ("log_id", "received_at")])


def vote_sentiments(details: DataFrame) -> DataFrame:
    votes = details.where(F.col("feedback").isNotNull())
    return votes.withColumn("feedback_category",
                            sentiment(F.col("feedback"), F.col("feedback_category")))


def sentiment_counts_stream(details: DataFrame) -> DataFrame:
    """Running vote counts per sentiment (complete-mode aggregation)."""
    return vote_sentiments(details).groupBy("feedback_category").agg(F.count(F.lit(1)).alias("n"))


def vote_minute_counts_stream(details: DataFrame) -> DataFrame:
    """Votes per tumbling UTC minute of event time and sentiment.  No
    watermark: a late vote still updates its (old) minute."""
    votes = vote_sentiments(details).where(F.col("event_time").isNotNull())
    return (votes.groupBy(F.window("event_time", "1 minute").alias("w"), "feedback_category")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "feedback_category", "n"))


def start_details(stream: DataFrame, table_path: str, checkpoint: str,
                  every: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Keep the details table at ``table_path`` current with a service-log stream."""
    w = (stream.writeStream.foreachBatch(lambda batch, batch_id: land_details(batch, table_path, batch_id))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()


def start_snapshots(result: DataFrame, table_path: str, checkpoint: str,
                    every: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Publish the complete result of a streaming aggregation after every
    trigger as a new snapshot folder ``snapshot=<batch>`` (atomic rename)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, table_path, batch_id)
    w = (result.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()
