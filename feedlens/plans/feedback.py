"""Correlating votes with their request and with the generated logical SQL.

``feedback_analysis`` pairs every vote with every log row of its request
(matched on the first 36 characters of the ECID).  ``feedback_with_lsql``
adds, per vote ECID, the SQL line the same user most recently produced in
the ten minutes up to the vote.

The SQL match is a backward as-of join (one shuffle, one sort, partitioned by
user and time bucket) rather than a band join followed by ranking, which
would compare every vote with every SQL line of a busy user.  Request rows
are reduced to the earliest time per ECID prefix before the join, since that
is the only request row the final result can keep.  The collapse by vote ECID
keeps one row per ECID and task before its shuffle, so the group of votes
without an ECID cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.feedback import (NEGATIVE, elapsed_seconds, lsql_hash,
                                         lsql_text, sentiment)
from feedlens.operators.joins import asof_join, interval_join, prefix_join
from feedlens.operators.ranking import first_per_group
from feedlens.plans.details import (feedback_events, log_details, may_be_sql_line, may_be_vote,
                                    sql_lines)

ECID_PREFIX = 36
LOOKBACK_SECONDS = 600

ANALYSIS_COLUMNS = ["user_id", "utterance", "datamodel_name", "feedback",
                    "feedback_category", "feedback_reason", "feedback_details",
                    "feedback_time", "feedback_ecid", "parent_ecid", "request_time",
                    "request_ecid", "elapsed_time"]

LSQL_COLUMNS = ["user_id", "utterance", "feedback", "feedback_category",
                "feedback_reason", "feedback_details", "datamodel_name",
                "elapsed_time", "request_time", "feedback_time", "lsql", "lsql_hash"]

# Tie-break of rows collapsed into one vote ECID: latest SQL line first,
# then the later vote, then the earliest request row, then the vote's text.
COLLAPSE_ORDER = [("sql_time", False), ("sql_message", False), ("feedback_time", False),
                  ("request_time", True), ("user_id", True), ("utterance", True),
                  ("feedback", True), ("feedback_reason", True),
                  ("feedback_details", True), ("datamodel_name", True)]


def vote_rows(details: DataFrame) -> DataFrame:
    """Votes renamed by role, with sentiment; the raw code is feedback_reason."""
    return feedback_events(details).select(
        "doc_id", "user_id", "utterance", "datamodel_name", "feedback",
        sentiment(F.col("feedback"), F.col("feedback_category")).alias("feedback_category"),
        F.col("feedback_category").alias("feedback_reason"),
        "feedback_details",
        F.col("event_time").alias("feedback_time"),
        F.col("ecid").alias("feedback_ecid"),
        "parent_ecid")


def vote_request_pairs(details: DataFrame, prefix_length: int = ECID_PREFIX) -> DataFrame:
    """Each vote with every log row whose ECID shares its parent ECID's prefix.

    Left outer: a vote without such a row appears once with NULL request
    columns.  The vote's own doc_id is kept as ``doc_id``.
    """
    requests = details.where(F.col("ecid").isNotNull()).select(
        F.col("ecid").alias("request_ecid"), F.col("event_time").alias("request_time"),
        F.col("doc_id").alias("request_doc_id"))
    return prefix_join(vote_rows(details), requests, "parent_ecid", "request_ecid",
                       prefix_length)


def feedback_analysis(details: DataFrame, prefix_length: int = ECID_PREFIX) -> DataFrame:
    """Every vote paired with every row of its request, with elapsed seconds."""
    pairs = vote_request_pairs(details, prefix_length)
    return pairs.select(
        *[c for c in ANALYSIS_COLUMNS if c != "elapsed_time"],
        elapsed_seconds(F.col("feedback_time"), F.col("request_time")).alias("elapsed_time"))


def request_fanout(details: DataFrame, prefix_length: int = ECID_PREFIX) -> DataFrame:
    """Votes whose ECID prefix matches two or more log rows."""
    prefix = lambda c: F.substring(c, 1, prefix_length)
    rows = (details.where(F.col("ecid").isNotNull()).groupBy(prefix("ecid").alias("request_key"))
            .agg(F.count(F.lit(1)).alias("matches")).where(F.col("matches") >= 2))
    return (vote_rows(details).join(rows, prefix("parent_ecid") == F.col("request_key"))
            .select(F.col("doc_id").alias("feedback_doc_id"), "matches"))


def _earliest_request(details: DataFrame, prefix_length: int) -> DataFrame:
    """Earliest event time per ECID prefix (NULL if all its rows lack a time)."""
    return (details.where(F.col("ecid").isNotNull())
            .groupBy(F.substring("ecid", 1, prefix_length).alias("request_key"))
            .agg(F.min("event_time").alias("request_time")))


def latest_sql_match(votes: DataFrame, details: DataFrame,
                     lookback_seconds: float = LOOKBACK_SECONDS,
                     sql: DataFrame | None = None) -> DataFrame:
    """Adds sql_time and sql_message: the vote user's latest SQL line within
    ``lookback_seconds`` before (or at) feedback_time; ties go to the greatest
    message.  ``votes`` needs user_id and feedback_time.  SQL lines come from
    ``sql`` (rows of sql_lines) or else from ``details``."""
    sql = (sql if sql is not None else sql_lines(details)).select("user_id", "event_time", "message")
    return asof_join(votes, sql, by="user_id", left_time="feedback_time",
                     right_time="event_time", tolerance_seconds=lookback_seconds,
                     right_columns={"sql_time": "event_time", "sql_message": "message"},
                     tie_order=["message"])


def feedback_with_lsql(details: DataFrame, lookback_seconds: float = LOOKBACK_SECONDS,
                       max_chars: int = 3000, prefix_length: int = ECID_PREFIX,
                       with_ecid: bool = False) -> DataFrame:
    """One row per vote ECID (all NULL ECIDs together) with its likely LSQL.

    Equivalent to taking every feedback_analysis row, pairing it with every
    same-user SQL line in [feedback_time - lookback, feedback_time], and
    keeping per vote ECID the first by: SQL time desc, SQL message desc,
    feedback_time desc, request_time asc, then user_id, utterance, feedback,
    feedback_reason, feedback_details, datamodel_name asc (NULLs last).
    ``with_ecid`` appends feedback_ecid, the group each row stands for.
    """
    return feedback_for_votes(vote_rows(details), details, lookback_seconds, max_chars,
                              prefix_length, with_ecid)


def feedback_for_votes(votes: DataFrame, details: DataFrame,
                       lookback_seconds: float = LOOKBACK_SECONDS, max_chars: int = 3000,
                       prefix_length: int = ECID_PREFIX, with_ecid: bool = False,
                       sql: DataFrame | None = None) -> DataFrame:
    """feedback_with_lsql for the vote ECID groups present in ``votes`` (rows
    of :func:`vote_rows`), with requests and SQL lines taken from ``details``
    (or SQL lines from ``sql``, rows of sql_lines).

    ``votes`` must hold every vote of each group it touches.
    """
    with_request = prefix_join(votes, _earliest_request(details, prefix_length),
                               "parent_ecid", "request_key", prefix_length,
                               right_columns=["request_time"])
    matched = latest_sql_match(with_request, details, lookback_seconds, sql=sql)
    best = first_per_group(matched, ["feedback_ecid"], COLLAPSE_ORDER).select(
        "*",
        elapsed_seconds(F.col("feedback_time"), F.col("request_time")).alias("elapsed_time"),
        lsql_text(F.col("sql_message"), max_chars).alias("lsql"),
        lsql_hash(F.col("sql_message")).alias("lsql_hash"))
    cols = LSQL_COLUMNS + (["feedback_ecid"] if with_ecid else [])
    return best.select(*cols)


def negative_feedback(feedback: DataFrame) -> DataFrame:
    """Thumbs-down rows (feedback_category exactly 'negative')."""
    return feedback.where(F.col("feedback_category") == NEGATIVE)


def latest_sql_per_vote(details: DataFrame,
                        lookback_seconds: float = LOOKBACK_SECONDS) -> DataFrame:
    """Per vote row: its latest same-user SQL line within the lookback."""
    votes = feedback_events(details).select(
        F.col("doc_id").alias("feedback_doc_id"), "user_id",
        F.col("event_time").alias("feedback_time"))
    return (latest_sql_match(votes, details, lookback_seconds)
            .select("feedback_doc_id", "sql_time", "sql_message"))


def vote_sql_candidates(details: DataFrame,
                        lookback_seconds: float = LOOKBACK_SECONDS) -> DataFrame:
    """Every same-user SQL line within the lookback of each vote (left outer)."""
    votes = feedback_events(details).select(
        F.col("doc_id").alias("feedback_doc_id"), "user_id",
        F.col("event_time").alias("feedback_time"))
    sql = sql_lines(details)
    return interval_join(votes, sql, by="user_id", left_time="feedback_time",
                         right_time="event_time", lookback_seconds=lookback_seconds,
                         right_columns={"sql_doc_id": "doc_id", "sql_time": "event_time"}).select(
        "feedback_doc_id", "sql_doc_id",
        elapsed_seconds(F.col("feedback_time"), F.col("sql_time")).alias("lag_s"))


def latest_vote_per_ecid(details: DataFrame) -> DataFrame:
    """Votes sharing an ECID collapsed to the latest; n_votes counts the group."""
    # Structs compare field by field with NULL lowest: the smallest is the latest
    # vote, ties by feedback and reason, NULLs last.
    latest = F.min(F.struct(
        F.col("feedback_time").isNull().alias("untimed"), (-F.unix_micros("feedback_time")).alias("age"),
        "feedback", F.col("feedback_reason").isNull().alias("no_reason"), "feedback_reason",
        "feedback_time", "feedback_category"))
    return (vote_rows(details).groupBy("feedback_ecid")
            .agg(F.count(F.lit(1)).alias("n_votes"), latest.alias("latest"))
            .select("feedback_ecid", "n_votes", "latest.feedback_time", "latest.feedback",
                    "latest.feedback_category"))


def vote_ecid_collisions(details: DataFrame, raw: DataFrame) -> DataFrame:
    """Vote ECIDs (NULL included) shared by two or more votes.  Repeats of one
    document in ``raw`` count once in n_distinct_docs."""
    texts = raw.select("doc_id", F.sha2("data", 256).alias("text"))
    return (vote_rows(details).join(texts, "doc_id").groupBy("feedback_ecid")
            .agg(F.count(F.lit(1)).alias("n_votes"),
                 F.count_distinct("text").alias("n_distinct_docs"),
                 F.min("feedback_time").alias("first_time"),
                 F.max("feedback_time").alias("last_time"))
            .where(F.col("n_votes") >= 2))


def unmatched_feedback(details: DataFrame, lookback_seconds: float = LOOKBACK_SECONDS,
                       prefix_length: int = ECID_PREFIX) -> DataFrame:
    """Vote rows without a request row, without a SQL line in the lookback, or
    without both (``missing``)."""
    asked = prefix_join(vote_rows(details), _earliest_request(details, prefix_length).withColumn("asked", F.lit(True)),
                        "parent_ecid", "request_key", prefix_length, right_columns=["asked"])
    matched = latest_sql_match(asked, details, lookback_seconds)
    no_request, no_sql = F.col("asked").isNull(), F.col("sql_time").isNull()
    return matched.where(no_request | no_sql).select(
        "doc_id", "user_id", "feedback_time",
        F.when(no_request & no_sql, "both").when(no_request, "request").otherwise("sql").alias("missing"))
