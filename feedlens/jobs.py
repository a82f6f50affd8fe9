"""Runnable jobs: each reads the stored tables under ``data_dir`` and returns
the DataFrame of one result.  ``data_dir`` holds ``<table>.parquet`` folders
or files (raw_logs, bucket_objects, pending_lines, service_log,
ingest_cursor).  Parameters take their documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.feedback import lsql_hash, lsql_text, sentiment
from feedlens.plans import details as det
from feedlens.plans import feedback as fb
from feedlens.plans import drilldown as drill
from feedlens.plans import exchanges
from feedlens.plans import field_catalog
from feedlens.plans import prediction as pred
from feedlens.plans import question_tuning as tuning
from feedlens.plans import raw_audit as audit
from feedlens.plans import reports as rep
from feedlens.plans import similar_utterances as sim
from feedlens.plans import sketches as sk
from feedlens.plans import refresh
from feedlens.plans import report_counts
from feedlens.plans import tuning_evidence as evidence
from feedlens.plans import views
from feedlens.session import ensure_utc, new_work_path, shared_dir, store
from feedlens.sources import export, files
from feedlens.sources import raw_merge as merge
from feedlens.sources.parted import PartedTable
from feedlens.sources.tables import (BUCKET_OBJECTS, PENDING_LINES, RAW_LOGS, SERVICE_LOG,
                                     cursor_time, read_table, read_table_stream)
from feedlens.streaming import feedback as sfb
from feedlens.streaming import ingest as ingest_stream_mod
from feedlens.streaming import live


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, RAW_LOGS)


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.log_details(_raw(spark, data_dir))


def _stored_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows parsed once and stored, for results that read them several times."""
    return store(_details(spark, data_dir), "details")


def _feedback(spark: SparkSession, data_dir: str, with_ecid: bool = False) -> DataFrame:
    return fb.feedback_with_lsql(_stored_details(spark, data_dir), with_ecid=with_ecid)


# --- detail rows -----------------------------------------------------------

def log_details(spark, data_dir):
    return _details(spark, data_dir)


def _vote_details(spark, data_dir):
    return det.log_details(_raw(spark, data_dir), text_filter=det.may_be_vote(F.col("data")))


def _sql_details(spark, data_dir):
    return det.log_details(_raw(spark, data_dir), text_filter=det.may_be_sql_line(F.col("data")))


def feedback_events(spark, data_dir):
    return det.feedback_events(_vote_details(spark, data_dir))


def sql_lines(spark, data_dir):
    return det.sql_lines(_sql_details(spark, data_dir))


def lsql_extract(spark, data_dir):
    return det.lsql_extract(det.sql_lines(_sql_details(spark, data_dir)))


def sentiment_of_votes(spark, data_dir):
    return det.vote_sentiment(det.feedback_events(_vote_details(spark, data_dir)))


def retain(spark, data_dir, days: int = 30, as_of=None):
    as_of = as_of if as_of is not None else cursor_time(spark, data_dir)
    return det.retain(_details(spark, data_dir), as_of, days)


# --- correlation -------------------------------------------------------------

def feedback_analysis(spark, data_dir):
    return fb.feedback_analysis(_stored_details(spark, data_dir))


def vote_request_pairs(spark, data_dir):
    pairs = fb.vote_request_pairs(_stored_details(spark, data_dir))
    return pairs.select(F.col("doc_id").alias("feedback_doc_id"), "request_doc_id")


def request_fanout(spark, data_dir):
    return fb.request_fanout(_stored_details(spark, data_dir))


def feedback_with_lsql(spark, data_dir):
    return _feedback(spark, data_dir)


def vote_sql_candidates(spark, data_dir):
    return fb.vote_sql_candidates(_stored_details(spark, data_dir))


def latest_sql_per_vote(spark, data_dir):
    return fb.latest_sql_per_vote(_stored_details(spark, data_dir))


def latest_vote_per_ecid(spark, data_dir):
    return fb.latest_vote_per_ecid(_vote_details(spark, data_dir))


def negative_feedback(spark, data_dir):
    return fb.negative_feedback(_feedback(spark, data_dir))


def thumbs_down_with_sql(spark, data_dir):
    """For each thumbs-down: who asked what, why it failed, and the SQL."""
    return fb.negative_feedback(_feedback(spark, data_dir)).select(
        "user_id", "utterance", "datamodel_name", "feedback_reason", "feedback_details",
        "feedback_time", "lsql", "lsql_hash")


def vote_ecid_collisions(spark, data_dir):
    return fb.vote_ecid_collisions(_vote_details(spark, data_dir), _raw(spark, data_dir))


def unmatched_feedback(spark, data_dir):
    return fb.unmatched_feedback(_stored_details(spark, data_dir))


# --- reports over feedback_with_lsql ----------------------------------------

def sentiment_counts(spark, data_dir):
    return rep.sentiment_counts(_feedback(spark, data_dir))


def sentiment_trend(spark, data_dir, grain: str = "day"):
    return rep.sentiment_trend(_feedback(spark, data_dir), grain)


def top_negative_patterns(spark, data_dir, k: int = 10):
    return rep.top_negative_patterns(_feedback(spark, data_dir), k)


def feedback_by_model(spark, data_dir):
    return rep.feedback_by_model(_feedback(spark, data_dir))


def feedback_by_user(spark, data_dir):
    return rep.feedback_by_user(_feedback(spark, data_dir))


def response_time_vs_satisfaction(spark, data_dir, width_s: int = 60):
    return rep.response_time_vs_satisfaction(_feedback(spark, data_dir), width_s)


def hourly_satisfaction(spark, data_dir):
    return rep.hourly_satisfaction(_feedback(spark, data_dir))


def lsql_match_rate_by_day(spark, data_dir):
    return rep.lsql_match_rate_by_day(_feedback(spark, data_dir))


def pattern_satisfaction(spark, data_dir):
    return rep.pattern_satisfaction(_feedback(spark, data_dir))


def model_pattern_negatives(spark, data_dir):
    return rep.model_pattern_negatives(_feedback(spark, data_dir))


def reason_code_breakdown(spark, data_dir):
    return rep.reason_code_breakdown(_feedback(spark, data_dir))


def repeated_negative_utterances(spark, data_dir, k: int = 20):
    return rep.repeated_negative_utterances(_feedback(spark, data_dir), k)


def question_pattern_satisfaction(spark, data_dir):
    return rep.question_pattern_satisfaction(_feedback(spark, data_dir))


def weekly_model_satisfaction_change(spark, data_dir):
    return rep.weekly_model_satisfaction_change(_feedback(spark, data_dir))


def _feedback_since(spark, data_dir, as_of, within_seconds):
    """feedback_with_lsql of the ECIDs that have a vote in the time asked for."""
    details = _stored_details(spark, data_dir)
    votes = rep.recent(fb.vote_rows(details), "feedback_time", as_of, within_seconds)
    return refresh.recompute_groups(details, votes.select(refresh.GROUP)).select(*fb.LSQL_COLUMNS)


def recent_count(spark, data_dir, as_of=None, within_seconds: float = 3600):
    as_of = as_of if as_of is not None else cursor_time(spark, data_dir)
    return rep.recent_count(_feedback_since(spark, data_dir, as_of, within_seconds), as_of, within_seconds)


def recent_feedback(spark, data_dir, as_of=None, within_seconds: float = 3600):
    as_of = as_of if as_of is not None else cursor_time(spark, data_dir)
    return rep.recent(_feedback_since(spark, data_dir, as_of, within_seconds), "feedback_time", as_of, within_seconds)


def ingest_health_check(spark, data_dir, as_of=None):
    cursor = cursor_time(spark, data_dir)
    return rep.ingest_health_check(_raw(spark, data_dir), _feedback(spark, data_dir),
                                   cursor, as_of)


# --- reports over detail rows -------------------------------------------------

def raw_count(spark, data_dir):
    return rep.raw_count(_raw(spark, data_dir))


def daily_activity_counts(spark, data_dir):
    return rep.daily_activity_counts(_details(spark, data_dir))


def message_kind_counts(spark, data_dir):
    return rep.message_kind_counts(_details(spark, data_dir))


def feedback_by_tenant(spark, data_dir):
    votes = det.feedback_events(_vote_details(spark, data_dir)).select(
        "tenant_id", "compartment_id",
        sentiment(F.col("feedback"), F.col("feedback_category")).alias("feedback_category"))
    return rep.feedback_by_tenant(votes)


def lsql_pattern_catalog(spark, data_dir):
    sql = det.sql_lines(_sql_details(spark, data_dir)).select(
        "user_id", "event_time", lsql_text(F.col("message")).alias("lsql"),
        lsql_hash(F.col("message")).alias("lsql_hash"))
    return rep.lsql_pattern_catalog(sql)


def name_variants(spark, data_dir):
    return rep.name_variants(_details(spark, data_dir))


# --- raw table and bucket audits ---------------------------------------------

def quarantine_bad_documents(spark, data_dir):
    """Writes invalid documents to a side table (valid rows continue to
    log_details) and returns the side table."""
    side = new_work_path(spark, "quarantine")
    audit.split_quarantine(_raw(spark, data_dir), side)
    return spark.read.schema("doc_id BIGINT, source_file STRING, reason STRING, data STRING").parquet(side)


def document_field_catalog(spark, data_dir):
    return field_catalog.document_field_catalog(_raw(spark, data_dir))


def duplicate_documents(spark, data_dir):
    return audit.duplicate_documents(_raw(spark, data_dir))


def file_load_audit(spark, data_dir):
    return audit.file_load_audit(_raw(spark, data_dir))


def ingest_latency_by_day(spark, data_dir):
    return audit.ingest_latency_by_day(_raw(spark, data_dir))


def late_arrivals(spark, data_dir):
    return audit.late_arrivals(det.log_details(_raw(spark, data_dir), keep=["file_time"]))


def ingest_progress(spark, data_dir):
    return audit.ingest_progress(_raw(spark, data_dir))


def files_since(spark, data_dir, since=None):
    since = since if since is not None else cursor_time(spark, data_dir)
    ensure_utc(spark)
    return audit.files_since(read_table(spark, data_dir, BUCKET_OBJECTS), since)


def files_missed_by_cursor(spark, data_dir):
    return audit.files_missed_by_cursor(read_table(spark, data_dir, BUCKET_OBJECTS),
                                        _raw(spark, data_dir), cursor_time(spark, data_dir))


def overwritten_objects(spark, data_dir):
    return audit.overwritten_objects(read_table(spark, data_dir, BUCKET_OBJECTS),
                                     _raw(spark, data_dir))


# --- drill-down ----------------------------------------------------------------

def trace_feedback(spark, data_dir, exact: bool = False):
    return drill.trace_feedback(_details(spark, data_dir), exact)


def next_event(spark, data_dir, exact: bool = False):
    return drill.next_event(_details(spark, data_dir), exact)


# --- approximate summaries -----------------------------------------------------

def approx_distinct_users_per_day(spark, data_dir):
    return sk.approx_distinct_users_per_day(_details(spark, data_dir))


def elapsed_time_quantiles(spark, data_dir):
    return sk.elapsed_time_quantiles(_feedback(spark, data_dir))


def approx_top_negative_patterns(spark, data_dir):
    return sk.approx_top_negative_patterns(_feedback(spark, data_dir))


# --- learned groupings and models -----------------------------------------------

def negative_utterance_groups(spark, data_dir):
    return sim.negative_utterance_groups(_feedback(spark, data_dir))


def closest_liked_answer(spark, data_dir):
    return tuning.closest_liked_answer(_feedback(spark, data_dir))


def synonym_candidates(spark, data_dir):
    return tuning.synonym_candidates(_feedback(spark, data_dir))


def release_check(spark, data_dir, release_time=None):
    """By default for a release two weeks before the last ingest run."""
    if release_time is None:
        release_time = cursor_time(spark, data_dir) - dt.timedelta(days=14)
    return evidence.release_check(_feedback(spark, data_dir), release_time)


def successful_rephrasings(spark, data_dir):
    return evidence.successful_rephrasings(_feedback(spark, data_dir, with_ecid=True))


def _negative_votes_for_training(details):
    votes = fb.vote_rows(details).where(F.col("feedback_category") == "negative")
    sql = fb.latest_sql_match(votes.select("doc_id", "user_id", "feedback_time"), details)
    return (votes.join(sql.select("doc_id", lsql_text(F.col("sql_message")).alias("lsql")), "doc_id")
            .select("doc_id", "feedback_reason", "utterance", "feedback_details",
                    "datamodel_name", "lsql"))


def reason_code_prediction(spark, data_dir, model_path: str | None = None):
    """Fits on labelled thumbs-down votes (fifth held out, metrics saved
    beside the model) and suggests a code for each unlabelled one."""
    votes = _negative_votes_for_training(_details(spark, data_dir)).checkpoint()
    path = model_path or new_work_path(spark, "reason-code-model")
    model, _ = pred.reason_code_model(votes, path)
    return pred.predict_reason_codes(votes, model)


def negative_vote_prediction(spark, data_dir, model_path: str | None = None):
    """Fits P(thumbs-down) on voted answers (fifth held out, AUC saved beside
    the model) and scores the answers that have no vote yet."""
    details = _stored_details(spark, data_dir)
    path = model_path or new_work_path(spark, "negative-vote-model")
    model, _ = pred.negative_vote_model(store(fb.feedback_with_lsql(details), "feedback"), path)
    return pred.score_negative_risk(exchanges.unvoted_answers(details), model)


# --- exchanges of users with the assistant -----------------------------------

def _distinct_details(spark, data_dir):
    """Stored detail rows, one per distinct document text."""
    raw = _raw(spark, data_dir).withColumn("text_hash", F.sha2("data", 256))
    return store(det.log_details(raw, keep=["text_hash"]).dropDuplicates(["text_hash"]).drop("text_hash"), "details")


def exchange_summary(spark, data_dir):
    return exchanges.exchange_summary(_distinct_details(spark, data_dir))


def sql_match_check(spark, data_dir):
    return exchanges.sql_match_check(_stored_details(spark, data_dir))


def user_return_after_vote(spark, data_dir, as_of=None, window_days: int = 7):
    as_of = as_of if as_of is not None else cursor_time(spark, data_dir)
    return exchanges.user_return_after_vote(_distinct_details(spark, data_dir), as_of, window_days)


# --- landing lines, exporting, refreshing -------------------------------------

def _new_raw_rows(spark, data_dir):
    """Not-yet-landed lines as raw rows, ids continuing after raw_logs."""
    raw = _raw(spark, data_dir)
    top = raw.agg(F.max("doc_id")).first()[0] or 0
    lines = files.pending_as_lines(read_table(spark, data_dir, PENDING_LINES),
                                   read_table(spark, data_dir, BUCKET_OBJECTS))
    return files.number_rows(lines, top).drop("line_no")


def _with_load(spark, raw, lines):
    """The raw table with numbered ``lines`` appended: only these are written."""
    root = new_work_path(spark, "raw-load")
    files.write_load(lines.withColumn("ingested_at", F.current_timestamp()), root, 0)
    return raw.select(*files.RAW_COLUMNS).unionByName(files.read_raw_table(spark, root).drop("load"))


def append_raw(spark, data_dir):
    """Appends the pending lines, with new doc_ids, as a load of their own;
    returns the whole table."""
    return _with_load(spark, _raw(spark, data_dir), _new_raw_rows(spark, data_dir)).select("data", "source_file", "file_time")


def strict_ingest(spark, data_dir):
    """Appends the new files, but nothing of a file with an unreadable
    document; returns what became of each file."""
    raw = _raw(spark, data_dir)
    new_files = files.files_created_after(read_table(spark, data_dir, BUCKET_OBJECTS), cursor_time(spark, data_dir))
    pending = read_table(spark, data_dir, PENDING_LINES).dropDuplicates(["object_name", "line_no"])
    report, lines = audit.accept_whole_files(new_files, files.pending_as_lines(pending, new_files))
    _with_load(spark, raw, files.number_rows(lines, raw.agg(F.max("doc_id")).first()[0] or 0))
    return report


def upsert_raw_by_entry_id(spark, data_dir):
    """Raw table unique by entry id after merging the pending lines."""
    pending = read_table(spark, data_dir, PENDING_LINES).where(~F.col("line").rlike(files.BLANK_LINE))
    new = merge.entries(pending.withColumnRenamed("line", "data"), ["object_name", "line_no"])
    table = store(merge.entries(_raw(spark, data_dir), ["doc_id"]), "entries")
    return store(merge.merge_entries(table, new), "entries")


def export_log_files(spark, data_dir):
    """Writes the service log as JSON-lines files under a fresh prefix and
    returns (file_name, data) of what was written."""
    ensure_utc(spark)
    prefix = new_work_path(spark, "export") + "/diag-logs/"
    export.export_logs(read_table(spark, data_dir, SERVICE_LOG), prefix)
    return export.read_exported(spark, prefix)


def _stream_details_table(spark, data_dir):
    """Path of a details table into which the live stream has been drained."""
    ensure_utc(spark)
    table = new_work_path(spark, "stream-details")
    live.start_details(read_table_stream(spark, data_dir, SERVICE_LOG), table, table + "-checkpoint",
                       available_now=True).awaitTermination()
    return table


def stream_log_details(spark, data_dir):
    """Drains the live stream into a details table; returns the table."""
    return live.read_details(spark, _stream_details_table(spark, data_dir)).select(*live.STREAM_DETAIL_COLUMNS)


def _stream_snapshot(spark, data_dir, build):
    stream = live.details_stream(spark, _stream_details_table(spark, data_dir))
    table = new_work_path(spark, "stream-counts")
    q = live.start_snapshots(build(stream), table, table + "-checkpoint", available_now=True)
    q.awaitTermination()
    return files.read_latest_snapshot(spark, table)


def stream_sentiment_counts(spark, data_dir):
    return _stream_snapshot(spark, data_dir, live.sentiment_counts_stream)


def stream_vote_minute_counts(spark, data_dir):
    return _stream_snapshot(spark, data_dir, live.vote_minute_counts_stream)


def stream_feedback_with_lsql(spark, data_dir):
    """Feedback-with-SQL kept current over the live stream (see
    feedlens.streaming.feedback); returns the final stored result."""
    ensure_utc(spark)
    root = new_work_path(spark, "stream-feedback")
    q = sfb.start_feedback_refresh(read_table_stream(spark, data_dir, SERVICE_LOG), root,
                                   available_now=True)
    q.awaitTermination()
    return sfb.read_feedback(spark, root).select(*fb.LSQL_COLUMNS)


def _materialised(df):
    """Write ``df`` once to the shared checkpoint folder and read it back, so
    the several branches below do not each re-parse the raw documents."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def late_lsql_changes(spark, data_dir):
    raw = _raw(spark, data_dir)
    new = _new_raw_rows(spark, data_dir)
    return refresh.lsql_changes(_materialised(det.log_details(raw)),
                                _materialised(det.log_details(new)))


def _details_before_and_after(spark, data_dir):
    """Stored detail rows of raw_logs, and of the pending lines after they landed."""
    new = store(det.log_details(_new_raw_rows(spark, data_dir)), "details")
    return _stored_details(spark, data_dir), new


def incremental_feedback_refresh(spark, data_dir):
    """Stores feedback_with_lsql over raw_logs, lands the pending lines and
    replaces the parts that they affect; returns the stored table."""
    old, new = _details_before_and_after(spark, data_dir)
    table = refresh.stored_feedback(spark, new_work_path(spark, "feedback"))
    table.replace(fb.feedback_with_lsql(old, with_ecid=True), None, 0)
    refresh.refresh_table(table, old.unionByName(new), new, 1)
    return table.read()


def refresh_reports(spark, data_dir):
    """Stores the charts' counts over raw_logs, lands the pending lines and
    moves the counts by the votes that changed; returns the stored counts."""
    old, new = _details_before_and_after(spark, data_dir)
    feedback = refresh.stored_feedback(spark, new_work_path(spark, "feedback"))
    reports = PartedTable(spark, new_work_path(spark, "reports"), report_counts.SCHEMA, report_counts.KEY)
    feedback.replace(fb.feedback_with_lsql(old, with_ecid=True), None, 0)
    reports.replace(report_counts.report_counts(feedback.read()), None, 0)
    report_counts.refresh_reports(reports, feedback, old.unionByName(new), new, 1)
    return reports.read()


def refresh_feedback_tables(spark, data_dir):
    """Writes log_details once, derives the two feedback results from the
    stored details, publishes all three under their names."""
    raw = _raw(spark, data_dir)
    root = new_work_path(spark, "published")
    files.write_snapshot(det.log_details(raw), f"{root}/log_details", 0)
    details = files.read_latest_snapshot(spark, f"{root}/log_details")
    return refresh.publish_tables(spark, {
        "log_details": details,
        "feedback_analysis": fb.feedback_analysis(details),
        "feedback_with_lsql": fb.feedback_with_lsql(details),
    }, root, 1)


def feedback_views(spark, data_dir):
    """Stores the raw table, creates the lasting views over it, appends the
    pending lines; returns what another session then reads by name."""
    root = new_work_path(spark, "viewed-raw")
    files.write_load(_raw(spark, data_dir), root, 0)
    views.create_feedback_views(spark, root)
    new = _new_raw_rows(spark, data_dir).withColumn("ingested_at", F.current_timestamp())
    files.write_load(new, root, 1)
    return spark.newSession().table("feedback_with_lsql")


def end_to_end_feedback(spark, data_dir):
    """Export the live stream to files, land them with the checkpointed
    stream ingest, publish the three feedback tables; returns
    feedback_with_lsql."""
    ensure_utc(spark)
    root = new_work_path(spark, "end-to-end")
    prefix = f"{root}/diag-logs/"
    q = export.export_stream(read_table_stream(spark, data_dir, SERVICE_LOG), prefix,
                             f"{root}/export-checkpoint", available_now=True)
    q.awaitTermination()
    ingest_stream_mod.ingest_once(spark, prefix, f"{root}/raw", f"{root}/ingest-checkpoint")
    raw = files.read_raw_table(spark, f"{root}/raw")
    files.write_snapshot(det.log_details(raw), f"{root}/log_details", 0)
    details = files.read_latest_snapshot(spark, f"{root}/log_details")
    refresh.publish_tables(spark, {
        "log_details": details,
        "feedback_analysis": fb.feedback_analysis(details),
        "feedback_with_lsql": fb.feedback_with_lsql(details),
    }, root, 1)
    return files.read_latest_snapshot(spark, f"{root}/feedback_with_lsql")
