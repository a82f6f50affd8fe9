"""Incremental and streaming results against full recomputation."""

from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.plans.details import log_details
from feedlens.plans.feedback import LSQL_COLUMNS, feedback_with_lsql
from feedlens.plans.refresh import lsql_changes, refresh_feedback
from feedlens.sources.tables import read_table
from feedlens.streaming.live import as_details, flatten_service_log
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _full_after_new(spark, d):
    raw = read_table(spark, d, "raw_logs").select("doc_id", "data")
    new = jobs._new_raw_rows(spark, d).select("doc_id", "data")
    return raw, new, log_details(raw.unionByName(new))


def test_incremental_refresh_equals_recompute(spark):
    d = data_dir("odd")
    got = jobs.incremental_feedback_refresh(spark, d)
    _, _, details = _full_after_new(spark, d)
    want = feedback_with_lsql(details, with_ecid=True)
    cols = LSQL_COLUMNS + ["feedback_ecid"]
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(want.select(*cols))


def test_lsql_changes_equal_full_diff(spark):
    d = data_dir("odd")
    raw, new, details = _full_after_new(spark, d)
    old = feedback_with_lsql(log_details(raw), with_ecid=True).alias("o")
    cur = feedback_with_lsql(details, with_ecid=True).alias("n")
    joined = cur.join(old, F.col("n.feedback_ecid").eqNullSafe(F.col("o.feedback_ecid")), "left")
    same = F.lit(True)
    for c in LSQL_COLUMNS:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    want = {r[0] for r in joined.where(F.col("o.feedback_ecid").isNull() & F.col("o.user_id").isNull()
                                       & F.col("o.feedback_time").isNull() | ~same)
            .select("n.feedback_ecid").collect()}
    got = lsql_changes(log_details(raw), log_details(new)).collect()
    assert {r.feedback_ecid for r in got} == want
    assert all(r.status in ("new", "changed") for r in got)


def test_refresh_with_nothing_new_keeps_table(spark):
    raw = read_table(spark, data_dir("odd"), "raw_logs")
    details = log_details(raw)
    stored = feedback_with_lsql(details, with_ecid=True)
    empty = details.limit(0)
    assert rows_of_spark(refresh_feedback(stored, details, empty)) == rows_of_spark(stored)


def test_stream_feedback_equals_batch(spark):
    d = data_dir("odd")
    got = jobs.stream_feedback_with_lsql(spark, d)
    batch = as_details(flatten_service_log(read_table(spark, d, "service_log").dropDuplicates(["log_id"])))
    want = feedback_with_lsql(batch).select(*LSQL_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)
    end_to_end = jobs.end_to_end_feedback(spark, d)
    assert rows_of_spark(end_to_end.select(*LSQL_COLUMNS)) == rows_of_spark(want)


def test_views_and_published_tables(spark):
    from feedlens.plans.refresh import register_views
    d = data_dir("odd")
    raw = read_table(spark, d, "raw_logs")
    assert register_views(spark, raw) == ["log_details", "feedback_analysis", "feedback_with_lsql"]
    n_view = spark.sql("SELECT count(*) FROM feedback_with_lsql").first()[0]
    counts = {r.table_name: r.row_count for r in jobs.refresh_feedback_tables(spark, d).collect()}
    assert counts["feedback_with_lsql"] == n_view
    assert counts["log_details"] == raw.count()
    assert spark.table("feedback_analysis").count() == counts["feedback_analysis"]


def test_published_tables_are_open_to_other_sessions(spark, tmp_path):
    from feedlens.plans.refresh import publish_tables
    for version in (1, 2):
        counts = publish_tables(spark, {"published_check": spark.range(10 * version)}, str(tmp_path), version)
        assert [tuple(r) for r in counts.collect()] == [("published_check", 10 * version)]
        assert spark.newSession().table("published_check").count() == 10 * version
    spark.sql("DROP VIEW published_check")
