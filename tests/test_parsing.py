import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlens.plans.details import log_details
from feedlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import doc, raw_of

UTC = dt.timezone.utc


def _details(spark, docs):
    return {r["doc_id"]: r for r in log_details(raw_of(spark, docs)).collect()}


def test_feedback_value_kinds(spark):
    base = '{"time":"2024-01-01T10:00:00Z","data":{"additionalDetails":{"feedback":%s,"userId":12}}}'
    docs = [base % v for v in ['null', '""', '{"x":1}', '[1]', '"{x}"', '"neutral"']]
    docs.append('{"data":{"additionalDetails":{"userid":"u"}}}')
    got = _details(spark, docs)
    assert [got[i]["feedback"] for i in range(1, 7)] == [None, None, None, None, "{x}", "neutral"]
    assert got[1]["user_id"] == "12"
    assert got[7]["user_id"] is None


def test_times(spark):
    times = ["2024-01-01T10:00:00Z", "2024-01-01T10:00:00.1Z", "2024-01-01T10:00:00.123456Z",
             "bad", "2024-01-01T10:00:00.000+00:00", "2024-13-01T10:00:00Z"]
    got = _details(spark, [doc(time=t, message="m") for t in times])
    spark_times = [got[i]["event_time"] for i in range(1, 7)]
    assert spark_times[0].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert spark_times[1].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 10, 0, 0, 100000)
    assert spark_times[2:] == [None, None, None, None]


def test_time_zone_does_not_matter(spark):
    docs = [doc(time="2024-01-01T10:00:05.250Z", message="m")]
    utc = log_details(raw_of(spark, docs)).select(F.unix_micros("event_time")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = log_details(raw_of(spark, docs)).select(F.unix_micros("event_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == ny == 1704103205250000


def test_invalid_documents_give_null_rows(spark):
    # Deliberately broken documents, made up for the test.
    docs = ['{bad', '{"data":{"message":"a","message":"b"}}', '{"data":{"message":"x"}}}',
            '{"data":{"message":"x"}} trailing', '[1,2]', '{"data":{"message":"ok"}}\r']
    got = _details(spark, docs)
    assert [got[i]["message"] for i in range(1, 7)] == [None] * 5 + ["ok"]


def test_payload_column_and_length_cap(spark):
    long_message = "x" * 4001
    raw = spark.createDataFrame([(1, doc(message=long_message))], "doc_id bigint, json_document string")
    assert log_details(raw, payload_col="json_document").first()["message"] == long_message
    assert log_details(raw, payload_col="json_document", max_value_bytes=4000).first()["message"] is None


def _python_reference(data: str):
    """Independent parse with the standard library, for the brute-force check."""
    def no_dups(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)
    try:
        obj = json.loads(data, object_pairs_hook=no_dups)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def get(path):
        cur = obj
        for p in path:
            if not isinstance(cur, dict) or p not in cur:
                return None
            cur = cur[p]
        if cur is None or isinstance(cur, (dict, list)) or cur == "":
            return None
        if isinstance(cur, bool):
            return "true" if cur else "false"
        return str(cur)
    return {"message": get(["data", "message"]), "user_id": get(["data", "additionalDetails", "userId"]),
            "feedback": get(["data", "additionalDetails", "feedback"]),
            "ecid": get(["data", "ecid"])}


def test_matches_python_parse_on_odd_table(spark):
    raw = read_table(spark, data_dir("odd"), "raw_logs")
    got = {r["doc_id"]: r for r in log_details(raw).collect()}
    for r in raw.select("doc_id", "data").collect():
        want = _python_reference(r["data"])
        row = got[r["doc_id"]]
        for col in ("message", "user_id", "feedback", "ecid"):
            assert row[col] == (want or {}).get(col), (r["doc_id"], col)


def test_numbers_come_back_as_written(spark):
    base = '{"userId":9,"data":{"userId":7.5,"additionalDetails":{"userId" : %s}}}'
    written = ["1.0", "12.50", "1e3", "-0.10", "42", "7.5"]
    got = _details(spark, [base % v for v in written])
    assert [got[i]["user_id"] for i in range(1, 7)] == written


def test_strict_mode_fails_on_bad_documents(spark):
    good = ['{"data":{"message":"m"}}', doc(time="2024-01-01T10:00:00Z", message="m")]
    assert log_details(raw_of(spark, good), strict=True).count() == 2
    # Deliberately broken documents, made up for the test.
    for bad in ('{bad', doc(time="yesterday")):
        with pytest.raises(Exception, match="bad document, doc_id 3"):
            log_details(raw_of(spark, [*good, bad]), strict=True).count()
