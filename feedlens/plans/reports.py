"""Reports and checks over the feedback results and the detail rows.

Every report is one aggregation (partial aggregation before the shuffle, so
a dominant group costs one row per task), optionally followed by a small
ranking over the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.sequence import group_row_number
from feedlens.functions.feedback import (NEGATIVE, POSITIVE, UNKNOWN, normalise_text,
                                         satisfaction, utc_day, utc_hour_of_day,
                                         utc_period_start)
from feedlens.plans.details import with_kind


def _counts_by_sentiment(cat: str = "feedback_category", unknown: bool = True):
    cols = [F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(cat) == POSITIVE).alias("n_positive"),
            F.count_if(F.col(cat) == NEGATIVE).alias("n_negative")]
    if unknown:
        cols.append(F.count_if(F.col(cat) == UNKNOWN).alias("n_unknown"))
    return cols


def _with_satisfaction(df: DataFrame) -> DataFrame:
    return df.withColumn("satisfaction", satisfaction(F.col("n_positive"), F.col("n_negative")))


def raw_count(raw: DataFrame) -> DataFrame:
    """Documents loaded, repeats and invalid documents included."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


def recent(df: DataFrame, time_col: str, as_of, within_seconds: float = 3600) -> DataFrame:
    """Rows with ``time_col`` strictly after ``as_of - within``; no upper bound."""
    start = F.timestamp_micros(F.lit(int(round(_micros(as_of) - within_seconds * 1_000_000))))
    return df.where(F.col(time_col) > start)


def _micros(ts) -> int:
    import datetime as dt
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def recent_count(feedback: DataFrame, as_of, within_seconds: float = 3600) -> DataFrame:
    """Freshness check: feedback rows newer than ``as_of - within``."""
    return recent(feedback, "feedback_time", as_of, within_seconds).agg(
        F.count(F.lit(1)).alias("row_count"))


def sentiment_counts(feedback: DataFrame) -> DataFrame:
    """Rows per sentiment bucket present."""
    return feedback.groupBy("feedback_category").agg(F.count(F.lit(1)).alias("n"))


def sentiment_trend(feedback: DataFrame, grain: str = "day") -> DataFrame:
    """Rows per (UTC period start, sentiment); grain hour, day, week or month."""
    return (feedback.groupBy(utc_period_start(F.col("feedback_time"), grain).alias("period"),
                             "feedback_category")
            .agg(F.count(F.lit(1)).alias("n")))


def top_negative_patterns(feedback: DataFrame, k: int = 10) -> DataFrame:
    """The k LSQL hashes with the most thumbs-down, with a sample query."""
    counts = (feedback.where((F.col("feedback_category") == NEGATIVE) & F.col("lsql_hash").isNotNull())
              .groupBy("lsql_hash")
              .agg(F.count(F.lit(1)).alias("n"), F.min("lsql").alias("sample_lsql")))
    top = counts.orderBy(F.desc("n"), "lsql_hash").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "lsql_hash"))
    return top.select(rank.alias("rank"), "lsql_hash", "n", "sample_lsql")


def feedback_by_model(feedback: DataFrame) -> DataFrame:
    """Votes and satisfaction per data model (exact name; NULL a group)."""
    return _with_satisfaction(feedback.groupBy("datamodel_name").agg(*_counts_by_sentiment()))


def feedback_by_user(feedback: DataFrame) -> DataFrame:
    """Votes, satisfaction and first/last vote time per user."""
    agg = feedback.groupBy("user_id").agg(*_counts_by_sentiment(),
                                          F.min("feedback_time").alias("first_time"),
                                          F.max("feedback_time").alias("last_time"))
    return _with_satisfaction(agg).select("user_id", "n", "n_positive", "n_negative",
                                          "n_unknown", "satisfaction", "first_time", "last_time")


def feedback_by_tenant(votes_with_sentiment: DataFrame) -> DataFrame:
    """Vote rows and satisfaction per (tenant, compartment)."""
    return _with_satisfaction(
        votes_with_sentiment.groupBy("tenant_id", "compartment_id")
        .agg(*_counts_by_sentiment(unknown=False)))


def response_time_vs_satisfaction(feedback: DataFrame, width_s: int = 60) -> DataFrame:
    """Satisfaction per elapsed-time bucket; NULL elapsed times form one bucket."""
    bucket = (F.floor(F.col("elapsed_time") / F.lit(width_s)) * F.lit(width_s)).cast("long")
    agg = feedback.groupBy(bucket.alias("bucket_start_s")).agg(
        *_counts_by_sentiment(unknown=False),
        # Average from integer milliseconds, so it does not depend on row order.
        (F.sum(F.round(F.col("elapsed_time") * 1000).cast("long"))
         / F.count("elapsed_time") / F.lit(1000.0)).alias("avg_elapsed"))
    return _with_satisfaction(agg).select("bucket_start_s", "n", "satisfaction", "avg_elapsed")


def hourly_satisfaction(feedback: DataFrame) -> DataFrame:
    """Satisfaction per UTC hour of day of the vote."""
    agg = (feedback.where(F.col("feedback_time").isNotNull())
           .groupBy(utc_hour_of_day(F.col("feedback_time")).alias("hour"))
           .agg(*_counts_by_sentiment(unknown=False)))
    return _with_satisfaction(agg)


def lsql_match_rate_by_day(feedback: DataFrame) -> DataFrame:
    """Per UTC day of the vote: rows, with a request, with LSQL, LSQL share."""
    return (feedback.groupBy(utc_day(F.col("feedback_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("request_time").alias("with_request"),
                 F.count("lsql").alias("with_lsql"))
            .withColumn("lsql_rate", F.col("with_lsql") / F.col("n")))


def pattern_satisfaction(feedback: DataFrame) -> DataFrame:
    """Satisfaction per LSQL hash."""
    return _with_satisfaction(
        feedback.where(F.col("lsql_hash").isNotNull()).groupBy("lsql_hash")
        .agg(*_counts_by_sentiment(unknown=False)))


def model_pattern_negatives(feedback: DataFrame) -> DataFrame:
    """Thumbs-down per (data model, LSQL hash), ranked within each model.

    The counts of a model with very many patterns are ranked by several tasks.
    """
    agg = (feedback.where((F.col("feedback_category") == NEGATIVE) & F.col("lsql_hash").isNotNull())
           .groupBy("datamodel_name", "lsql_hash").agg(F.count(F.lit(1)).alias("n")))
    return (group_row_number(agg, ["datamodel_name"], [-F.col("n"), "lsql_hash"], "rank")
            .withColumn("rank", F.col("rank").cast("int")))


def reason_code_breakdown(feedback: DataFrame) -> DataFrame:
    """Thumbs-down per (data model, reason code) and share of the model's."""
    agg = (feedback.where(F.col("feedback_category") == NEGATIVE)
           .groupBy("datamodel_name", "feedback_reason").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("datamodel_name")
    return agg.withColumn("share", F.col("n") / F.sum("n").over(w))


def repeated_negative_utterances(feedback: DataFrame, k: int = 20) -> DataFrame:
    """The k most disliked questions, ignoring case and spacing."""
    keyed = (feedback.where((F.col("feedback_category") == NEGATIVE) & F.col("utterance").isNotNull())
             .withColumn("utterance_norm", normalise_text(F.col("utterance")))
             .where(F.col("utterance_norm") != ""))
    agg = keyed.groupBy("utterance_norm").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("datamodel_name").alias("models"))
    top = agg.orderBy(F.desc("n"), "utterance_norm").limit(k)
    w = Window.orderBy(F.desc("n"), "utterance_norm")
    return top.select(F.row_number().over(w).alias("rank"), "utterance_norm", "n", "users", "models")


def question_pattern_satisfaction(feedback: DataFrame) -> DataFrame:
    """Votes and satisfaction per (normalised question, LSQL hash): which
    generated query pattern answered which question, and how it was liked."""
    keyed = (feedback.where(F.col("utterance").isNotNull() & F.col("lsql_hash").isNotNull())
             .withColumn("utterance_norm", normalise_text(F.col("utterance")))
             .where(F.col("utterance_norm") != ""))
    return _with_satisfaction(keyed.groupBy("utterance_norm", "lsql_hash")
                              .agg(*_counts_by_sentiment(unknown=False)))


def weekly_model_satisfaction_change(feedback: DataFrame) -> DataFrame:
    """Satisfaction per data model and UTC week, with the change from the
    same model in the calendar week before, NULL if it has no votes there."""
    agg = _with_satisfaction(
        feedback.where(F.col("feedback_time").isNotNull() & F.col("datamodel_name").isNotNull())
        .groupBy("datamodel_name",
                 F.to_date(utc_period_start(F.col("feedback_time"), "week")).alias("week"))
        .agg(*_counts_by_sentiment(unknown=False)))
    w = Window.partitionBy("datamodel_name").orderBy("week")
    follows = F.lag("week").over(w) == F.date_sub("week", 7)
    change = F.when(follows, F.col("satisfaction") - F.lag("satisfaction").over(w))
    return agg.select("datamodel_name", "week", "n_positive", "n_negative", "satisfaction", change.alias("change"))


def daily_activity_counts(details: DataFrame) -> DataFrame:
    """Per UTC day: rows by kind and distinct users."""
    k = with_kind(details)
    return (k.groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.count_if(F.col("kind") == "request").alias("requests"),
                 F.count_if(F.col("kind") == "sql").alias("sql_lines"),
                 F.count_if(F.col("kind") == "vote").alias("votes"),
                 F.count_if(F.col("kind") == "other").alias("other"),
                 F.count_distinct("user_id").alias("users")))


def message_kind_counts(details: DataFrame) -> DataFrame:
    """Rows per (category, kind)."""
    return with_kind(details).groupBy("category", "kind").agg(F.count(F.lit(1)).alias("n"))


def lsql_pattern_catalog(sql_with_lsql: DataFrame) -> DataFrame:
    """Per LSQL hash: lines, users, first/last seen and a sample query."""
    return (sql_with_lsql.where(F.col("lsql_hash").isNotNull()).groupBy("lsql_hash")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("user_id").alias("n_users"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                 F.min("lsql").alias("sample_lsql")))


def name_variants(details: DataFrame) -> DataFrame:
    """User ids and data model names that differ only in case or spacing."""
    names = [F.struct(F.lit(field).alias("field"), F.col(field).alias("value"))
             for field in ("user_id", "datamodel_name")]
    values = details.select(F.inline(F.array(*names))).where(F.col("value").isNotNull())
    per_value = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    return (per_value.groupBy("field", normalise_text(F.col("value")).alias("name_norm"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
            .where(F.col("variants") >= 2))


def ingest_health_check(raw: DataFrame, feedback: DataFrame, last_processed_time,
                        as_of=None) -> DataFrame:
    """One row: raw rows, recent votes, unknown votes, cursor, healthy flag.

    Both inputs are reduced by one global aggregation over their tagged
    union (a single pass, partial counts per task).
    """
    as_of = as_of if as_of is not None else last_processed_time
    start = _micros(as_of) - 3_600_000_000
    tagged = (raw.select(F.lit(True).alias("is_raw"), F.lit(None).cast("long").alias("t"),
                         F.lit(None).cast("string").alias("c"))
              .unionByName(feedback.select(F.lit(False).alias("is_raw"),
                                           F.unix_micros("feedback_time").alias("t"),
                                           F.col("feedback_category").alias("c"))))
    counts = tagged.agg(
        F.count_if(F.col("is_raw")).alias("raw_rows"),
        F.count_if(~F.col("is_raw") & (F.col("t") > F.lit(start))).alias("recent_votes"),
        F.count_if(~F.col("is_raw") & (F.col("c") == UNKNOWN)).alias("unknown_votes"))
    return counts.select(
        "raw_rows", "recent_votes", "unknown_votes",
        F.lit(last_processed_time).cast("timestamp").alias("last_processed_time"),
        ((F.col("raw_rows") > 0) & (F.col("recent_votes") > 0)
         & (F.col("unknown_votes") == 0)).alias("healthy"))
