"""Vote queries on a few made-up exchanges, with rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.json_fields import document_is_valid, parse_document
from feedlens.plans import feedback as fb
from feedlens.plans import reports as rep
from feedlens.plans.details import log_details
from feedlens.streaming import live
from feedlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import REQUEST, SQL, VOTE, doc, raw_of


@pytest.fixture(scope="module")
def exchanges(spark):
    lines = [REQUEST, SQL, VOTE, {**VOTE}, {**VOTE, "ecid": "f2", "user": "u9"},
             {**VOTE, "ecid": "f3", "parent": None}, {**VOTE, "ecid": "f4", "user": None, "parent": "none"}]
    return raw_of(spark, [doc(**line) for line in lines]).cache()


def test_request_pairs(exchanges):
    pairs = fb.vote_request_pairs(log_details(exchanges))
    assert sorted((r.doc_id, r.request_doc_id) for r in pairs.where("request_doc_id is not null").collect()) == [
        (3, 1), (4, 1), (5, 1)]
    assert sorted(r.doc_id for r in pairs.where("request_doc_id is null").collect()) == [6, 7]


def test_sql_candidates(exchanges):
    rows = fb.vote_sql_candidates(log_details(exchanges)).collect()
    assert sorted(map(tuple, rows)) == [(3, 2, 4.25), (4, 2, 4.25), (5, None, None), (6, 2, 4.25), (7, None, None)]


def test_unmatched(exchanges):
    rows = fb.unmatched_feedback(log_details(exchanges)).select("doc_id", "missing").collect()
    assert sorted(map(tuple, rows)) == [(5, "sql"), (6, "request"), (7, "both")]


def test_collisions_count_repeated_documents_once(exchanges):
    row, = fb.vote_ecid_collisions(log_details(exchanges), exchanges).collect()
    assert (row.feedback_ecid, row.n_votes, row.n_distinct_docs) == ("f1", 2, 1)


def test_weekly_change_needs_the_week_before(spark):
    day = lambda n: dt.datetime(2024, 1, n, 12)
    rows = [("m", day(1), "positive"), ("m", day(9), "positive"), ("m", day(10), "negative"),
            ("m", day(24), "negative"), (None, day(1), "negative")]
    df = spark.createDataFrame(rows, "datamodel_name string, feedback_time timestamp, feedback_category string")
    got = rep.weekly_model_satisfaction_change(df).orderBy("week").collect()
    assert [(r.week.day, r.satisfaction, r.change) for r in got] == [(1, 1.0, None), (8, 0.5, -0.5), (22, 0.0, None)]


def test_text_after_a_document_makes_it_invalid(spark):
    good = '{"id": "a"}'
    df = spark.createDataFrame([(good,), (good + ",0]zzz",), (good + ",0]",), (good + " ",)], "t string")
    assert [r[0] for r in df.select(document_is_valid(parse_document(F.col("t")))).collect()] == [True, False, False, True]


def test_stream_keeps_entries_that_arrive_newest_first(spark, tmp_path):
    log = read_table(spark, data_dir("sf0.001"), "service_log")
    days = sorted((r[0] for r in log.select(F.to_date("received_at")).distinct().collect()), reverse=True)
    for day in days:
        log.where(F.to_date("received_at") == day).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "in"))
    query = live.start_details(stream, str(tmp_path / "out"), str(tmp_path / "check"), available_now=True)
    query.awaitTermination()
    got = [r[0] for r in live.read_details(spark, str(tmp_path / "out")).select("log_id").collect()]
    assert sorted(got) == sorted(r[0] for r in log.select("log_id").distinct().collect())
