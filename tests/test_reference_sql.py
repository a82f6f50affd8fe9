"""Each query against its plain-SQL statement, run by DuckDB on the same
tables, compared as multisets of rows.  Votes with their sentiment and the
feedback_with_lsql rows, which have tests of their own, are given to DuckDB
as tables; the statements check what is built on them."""

import pytest

from feedlens import jobs
from feedlens.plans.feedback import vote_rows
from feedlens.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

# query job -> reference statement
CHECKED = {
    "log_details": "log_details", "feedback_events": "feedback_events", "sql_lines": "sql_lines",
    "lsql_extract": "lsql_extract", 
    "feedback_analysis": "feedback_analysis", "request_fanout": "request_fanout",
    "latest_sql_per_vote": "latest_sql_per_vote",
    "latest_vote_per_ecid": "latest_vote_per_ecid", "negative_feedback": "negative_feedback",
    "sentiment_counts": "sentiment_counts", "sentiment_trend": "sentiment_trend",
    "top_negative_patterns": "top_negative_patterns", "feedback_by_model": "feedback_by_model",
    "feedback_by_user": "feedback_by_user",
    "response_time_vs_satisfaction": "response_time_vs_satisfaction",
    "hourly_satisfaction": "hourly_satisfaction", "lsql_match_rate_by_day": "lsql_match_rate_by_day",
    "pattern_satisfaction": "pattern_satisfaction", "model_pattern_negatives": "model_pattern_negatives",
    "reason_code_breakdown": "reason_code_breakdown",
    "repeated_negative_utterances": "repeated_negative_utterances",
    "recent_count": "recent_count", "recent_feedback": "recent_feedback",
    "ingest_health_check": "ingest_health_check", "raw_count": "raw_count",
    "daily_activity_counts": "daily_activity_counts", "message_kind_counts": "message_kind_counts",
    "feedback_by_tenant": "feedback_by_tenant", "lsql_pattern_catalog": "lsql_pattern_catalog",
    "name_variants": "name_variants", "duplicate_documents": "duplicate_documents",
    "ingest_latency_by_day": "ingest_latency_by_day", "late_arrivals": "late_arrivals",
    "ingest_progress": "ingest_progress", "files_since": "files_since",
    "files_missed_by_cursor": "files_missed_by_cursor", "overwritten_objects": "overwritten_objects",
    "trace_feedback": "trace_feedback", "next_event": "next_event",
    "stream_log_details": "stream_log_details", 
    "append_raw": "append_raw",
    "quarantine_bad_documents": "quarantine_bad_documents", "file_load_audit": "file_load_audit",
    "question_pattern_satisfaction": "question_pattern_satisfaction",
}

# The largest statements also run on a larger table set.
ON_SF001 = ["log_details", "feedback_analysis", "latest_sql_per_vote",
            "next_event", "daily_activity_counts", "files_since"]

_duck = {}


def _con(spark, name):
    if name not in _duck:
        con = _duck[name] = duck(data_dir(name))
        votes = vote_rows(jobs.log_details(spark, data_dir(name)))
        for view, df in (("vote_rows", votes), ("feedback_with_lsql", jobs.feedback_with_lsql(spark, data_dir(name)))):
            rows = df.toArrow()
            con.execute(f"CREATE TABLE {view} AS SELECT * FROM rows")
    return _duck[name]


@pytest.mark.parametrize("job", ON_SF001)
def test_sf001_tables(spark, job):
    df = getattr(jobs, job)(spark, data_dir("sf0.01"))
    assert_same(df, _con(spark, "sf0.01"), reference_sql(CHECKED[job]), job)
