"""Exchanges of users with the assistant: a request, its SQL and its votes.

The log rows of one exchange share the first 36 characters of their ECID; a
vote names the exchange in its parent ECID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.feedback import (NEGATIVE, POSITIVE, UNKNOWN, elapsed_seconds, is_sql_line, lsql_hash,
                                         lsql_text, sentiment)
from feedlens.plans.details import feedback_events, sql_lines, with_kind
from feedlens.plans.feedback import ECID_PREFIX, latest_sql_match, vote_rows

DAY_MICROS = 86_400_000_000


def _exchange_id(ecid):
    return F.substring(ecid, 1, ECID_PREFIX)


def _exchanges(details: DataFrame) -> DataFrame:
    """One row per requested exchange, from a single aggregation of all rows."""
    request, sql, vote = F.col("kind") == "request", is_sql_line(F.col("message")), F.col("feedback").isNotNull()
    # A vote may carry SQL text of its own: it then counts in both exchanges.
    parts = F.array(
        F.struct(_exchange_id("ecid").alias("exchange_id"), request.alias("request"), sql.alias("sql"),
                 F.lit(False).alias("vote")),
        F.struct(_exchange_id("parent_ecid").alias("exchange_id"), F.lit(False).alias("request"),
                 F.lit(False).alias("sql"), vote.alias("vote")))
    rows = (with_kind(details)
            .select("event_time", "user_id", "datamodel_name", "utterance", "message",
                    sentiment(F.col("feedback"), F.col("feedback_category")).alias("sentiment"), F.inline(parts))
            .where(F.col("exchange_id").isNotNull() & (F.col("request") | F.col("sql") | F.col("vote"))))
    of = lambda part, value: F.when(F.col(part), value)
    votes = lambda kind: F.count_if(F.col("vote") & (F.col("sentiment") == kind))
    return (rows.groupBy("exchange_id")
            .agg(F.max("request").alias("requested"),
                 F.min(of("request", F.col("event_time"))).alias("request_time"),
                 F.min(of("request", F.col("user_id"))).alias("user_id"),
                 F.min(of("request", F.col("datamodel_name"))).alias("datamodel_name"),
                 F.min(of("request", F.col("utterance"))).alias("utterance"),
                 F.count_if("sql").alias("n_sql"),
                 F.min(of("sql", F.col("event_time"))).alias("sql_time"),
                 F.max(of("sql", F.struct("event_time", "message"))).alias("last_sql"),
                 votes(POSITIVE).alias("n_positive"), votes(NEGATIVE).alias("n_negative"),
                 votes(UNKNOWN).alias("n_unknown"))
            .where("requested"))


def exchange_summary(details: DataFrame) -> DataFrame:
    """Per request to the assistant, voted on or not: how long until it
    generated SQL, how much, and the votes on the answer."""
    return _exchanges(details).select(
        "exchange_id", "request_time", "user_id", "datamodel_name", "n_sql",
        elapsed_seconds(F.col("sql_time"), F.col("request_time")).alias("first_sql_s"),
        "n_positive", "n_negative", "n_unknown")


def unvoted_answers(details: DataFrame) -> DataFrame:
    """Exchanges with generated SQL and no vote so far, with the latest SQL."""
    message = F.col("last_sql.message")
    return (_exchanges(details)
            .where("n_sql > 0 AND n_positive + n_negative + n_unknown = 0")
            .select("exchange_id", "request_time", "user_id", "utterance", "datamodel_name",
                    lsql_text(message).alias("lsql"), lsql_hash(message).alias("lsql_hash")))


def sql_match_check(details: DataFrame) -> DataFrame:
    """Whether the SQL credited to a vote by user and time (timed) belongs to
    the exchange voted on (own).

    outcome: 'same', 'different', 'time_only', 'own_only' or 'none'.
    """
    votes = vote_rows(details).select("doc_id", "user_id", "feedback_time", _exchange_id("parent_ecid").alias("exchange_id"))
    timed = latest_sql_match(votes, details)
    own = (details.where(is_sql_line(F.col("message")) & F.col("ecid").isNotNull())
           .select(_exchange_id("ecid").alias("exchange_id"), "event_time", "message"))
    last = own.groupBy("exchange_id").agg(F.max(F.struct("event_time", "message")).alias("own"))
    # Inner joins leave out votes that name no exchange; they come back by doc_id.
    owned = timed.join(last, "exchange_id").select("doc_id", lsql_hash(F.col("own.message")).alias("own_hash"),
                                                   F.lit(True).alias("has_own"))
    lines = own.select("exchange_id", F.col("event_time").alias("sql_time"), F.col("message").alias("sql_message"))
    same = (timed.join(lines, ["exchange_id", "sql_time", "sql_message"], "left_semi")
            .select("doc_id", F.lit(True).alias("same")))
    has_timed, has_own = F.col("sql_time").isNotNull(), F.col("has_own").isNotNull()
    outcome = (F.when(F.col("same"), "same").when(has_timed & has_own, "different")
               .when(has_timed, "time_only").when(has_own, "own_only").otherwise("none"))
    return (timed.join(owned, "doc_id", "left").join(same, "doc_id", "left")
            .select("doc_id", outcome.alias("outcome"), lsql_hash(F.col("sql_message")).alias("timed_hash"), "own_hash"))


def user_return_after_vote(details: DataFrame, as_of, window_days: int = 7) -> DataFrame:
    """Per sentiment: votes, and those whose user asked again within the window.

    Votes later than ``as_of`` less the window are left out, as their window
    is not over.  Requests are reduced to the first and last per user and day.
    A day strictly inside a vote's window answers by having a request at all,
    the vote's own day by its last request, the window's last day by its first.
    """
    day = lambda t: F.floor(t / F.lit(DAY_MICROS))
    time = F.unix_micros("event_time")
    known = details.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    end = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.lit(window_days * DAY_MICROS)
    votes = feedback_events(known).where(time <= end).select(
        "user_id", time.alias("voted"), day(time).alias("day"),
        sentiment(F.col("feedback"), F.col("feedback_category")).alias("feedback_category"))
    requests = (with_kind(known).where("kind = 'request'")
                .groupBy("user_id", day(time).alias("asked_day"))
                .agg(F.min(time).alias("first"), F.max(time).alias("last"))
                .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(window_days)))))
    near = (requests.groupBy("user_id", (F.col("asked_day") - F.col("ahead")).alias("day"))
            .agg(F.max(F.when(F.col("ahead") == 0, F.col("last"))).alias("same_day"),
                 F.max(F.col("ahead").between(1, window_days - 1)).alias("between"),
                 F.min(F.when(F.col("ahead") == window_days, F.col("first"))).alias("last_day")))
    followed = F.coalesce(F.col("between"), F.lit(False)) | F.coalesce(
        F.col("same_day") > F.col("voted"), F.lit(False)) | F.coalesce(
        F.col("last_day") <= F.col("voted") + F.lit(window_days * DAY_MICROS), F.lit(False))
    return (votes.join(near, ["user_id", "day"], "left").groupBy("feedback_category")
            .agg(F.count(F.lit(1)).alias("n_votes"), F.count_if(followed).alias("n_followed"))
            .withColumn("share", F.col("n_followed") / F.col("n_votes")))
