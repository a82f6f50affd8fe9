"""The live stream in any order of arrival, with made-up repeats of real entries."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.plans.feedback import LSQL_COLUMNS, feedback_with_lsql
from feedlens.sources.tables import read_table
from feedlens.streaming import feedback, live
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.fixture
def arrivals(spark, tmp_path):
    """The service log in three files, the newest entries first, each file with
    some entries of another; read one file per batch."""
    log = read_table(spark, data_dir("odd"), "service_log")
    turn = F.pmod(F.xxhash64("log_id"), F.lit(10))
    age = F.ntile(3).over(Window.orderBy(F.desc_nulls_first("received_at"), "log_id"))
    cut = log.withColumn("age", age).withColumn("turn", turn).checkpoint()
    for k in (1, 2, 3):
        folder = str(tmp_path / f"part{k}")
        cut.where((F.col("age") == k) | (F.col("turn") == k)).select(*log.columns).coalesce(1).write.parquet(folder)
        name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        (tmp_path / "log").mkdir(exist_ok=True)
        target = tmp_path / "log" / f"{k}.parquet"
        target.write_bytes((tmp_path / f"part{k}" / name).read_bytes())
        os.utime(target, (k * 1000, k * 1000))
    stream = (spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d")
              .parquet(str(tmp_path / "log")))
    return stream, live.flatten_service_log(log.dropDuplicates(["log_id"]))


def test_entries_land_once_whenever_they_repeat(spark, tmp_path, arrivals):
    stream, want = arrivals
    table = str(tmp_path / "details")
    for _ in range(2):
        live.start_details(stream, table, str(tmp_path / "cp"), available_now=True).awaitTermination()
    landed = live.read_details(spark, table)
    assert landed.select("snapshot").distinct().count() == 3
    assert rows_of_spark(landed.select("log_id")) == rows_of_spark(want.select("log_id"))
    counts = live.start_snapshots(live.sentiment_counts_stream(live.details_stream(spark, table)), str(tmp_path / "counts"),
                                  str(tmp_path / "cp2"), available_now=True)
    counts.awaitTermination()
    got = {r.feedback_category: r.n for r in jobs.files.read_latest_snapshot(spark, str(tmp_path / "counts")).collect()}
    assert got == {r.feedback_category: r.n for r in live.sentiment_counts_stream(want).collect()}


def test_feedback_does_not_depend_on_arrival(spark, tmp_path, arrivals):
    stream, want = arrivals
    feedback.start_feedback_refresh(stream, str(tmp_path / "live"), available_now=True).awaitTermination()
    got = feedback.read_feedback(spark, str(tmp_path / "live")).select(*LSQL_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(feedback_with_lsql(live.as_details(want)).select(*LSQL_COLUMNS))


def test_minute_counts_equal_plain_counts(spark):
    got = jobs.stream_vote_minute_counts(spark, data_dir("odd"))
    log = live.flatten_service_log(read_table(spark, data_dir("odd"), "service_log").dropDuplicates(["log_id"]))
    votes = live.vote_sentiments(log).where("event_time IS NOT NULL")
    want = votes.groupBy(F.date_trunc("minute", "event_time"), "feedback_category").count()
    assert rows_of_spark(got) == rows_of_spark(want)
