"""Flattening raw JSON documents into typed detail rows, and row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.feedback import (SELECT_MARK, SQL_REQUEST_MARK, is_sql_line, lsql_hash,
                                         lsql_text, sentiment)
from feedlens.functions.json_fields import (DETAIL_PATHS, TIME_PATH, event_time, json_scalar,
                                            with_document)

DETAIL_COLUMNS = ["doc_id"] + [name for name, _ in DETAIL_PATHS] + ["event_time"]


# Necessary conditions on a document's raw text, checked before parsing.
# A key or marker spelled differently in the text can only be one written
# with \u escapes, so texts holding "\u" always pass.
def may_be_vote(text: Column) -> Column:
    """False only for texts that cannot hold a feedback value."""
    return text.contains('"feedback"') | text.contains("\\u")


def may_be_sql_line(text: Column) -> Column:
    """False only for texts whose message cannot hold both SQL markers."""
    esc = text.contains("\\u")
    return (text.contains(SQL_REQUEST_MARK) | esc) & (text.contains(SELECT_MARK) | esc)


def detail_columns(doc: Column, text: Column, max_value_bytes: int | None = None) -> list[Column]:
    """The thirteen typed columns of a parsed document and its text."""
    return [*[json_scalar(doc, path, max_value_bytes, text).alias(name) for name, path in DETAIL_PATHS],
            event_time(doc).alias("event_time")]


def log_details(raw: DataFrame, payload_col: str = "data",
                max_value_bytes: int | None = None, id_col: str = "doc_id",
                text_filter: Column | None = None, keep: Sequence[str] = (),
                strict: bool = False) -> DataFrame:
    """One typed row per raw document; filters nothing.

    Each document is parsed once.  Invalid JSON (including duplicate keys or
    text after the object) yields a row of NULLs; a time that is not
    ``YYYY-MM-DDTHH:MM:SS[.fff]Z`` yields a NULL event_time.
    ``text_filter``, a condition on the raw text (see :func:`may_be_vote`),
    skips rows before they are parsed; it must be a necessary condition of
    the filter applied afterwards.  ``keep`` names columns of ``raw`` to append.
    With ``strict`` a query over the result fails on a document that is
    invalid or has a time that cannot be read.
    """
    if text_filter is not None:
        raw = raw.where(text_filter)
    parsed = with_document(
        raw.select(F.col(id_col).alias("doc_id"), F.col(payload_col).alias("__text"), *keep), "__text")
    doc = F.col("__doc")
    if strict:
        bad = doc.isNull() | (json_scalar(doc, TIME_PATH).isNotNull() & event_time(doc).isNull())
        message = F.concat(F.lit("bad document, doc_id "), F.coalesce(F.col("doc_id").cast("string"), F.lit("NULL")))
        parsed = parsed.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(True))
    return parsed.select("doc_id", *detail_columns(doc, F.col("__text"), max_value_bytes), *keep)


def feedback_events(details: DataFrame) -> DataFrame:
    """Detail rows that carry a vote (feedback not NULL), columns unchanged."""
    return details.where(F.col("feedback").isNotNull())


def sql_lines(details: DataFrame) -> DataFrame:
    """Rows whose message holds both 'SQL Request' and 'SELECT' (case-sensitive)."""
    return (details.where(is_sql_line(F.col("message")))
            .select("doc_id", "user_id", "event_time", "message"))


def lsql_extract(sql: DataFrame, max_chars: int = 3000) -> DataFrame:
    """Logical SQL text and request hash of each SQL line."""
    return sql.select("doc_id", lsql_text(F.col("message"), max_chars).alias("lsql"),
                      lsql_hash(F.col("message")).alias("lsql_hash"))


def vote_sentiment(votes: DataFrame) -> DataFrame:
    """Sentiment of each vote row; the raw reason code is kept as feedback_reason."""
    return votes.select(
        "doc_id", "feedback",
        F.col("feedback_category").alias("feedback_reason"),
        sentiment(F.col("feedback"), F.col("feedback_category")).alias("feedback_category"))


def retention_start(as_of, days: int) -> Column:
    """The time from which rows are kept: ``days`` (1 to 180) before ``as_of``."""
    if not isinstance(days, int) or not 1 <= days <= 180:
        raise ValueError("days must be an integer from 1 to 180")
    return F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))


def retain(details: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows with event_time strictly after ``as_of - days`` (1 to 180 days).

    There is no upper bound and NULL times are dropped; nothing is deleted.
    """
    return details.where(F.col("event_time") > retention_start(as_of, days))


def with_kind(details: DataFrame) -> DataFrame:
    """Adds ``kind``: vote, sql, request or other, first match wins."""
    from feedlens.functions.feedback import REQUEST_MESSAGE
    kind = (F.when(F.col("feedback").isNotNull(), F.lit("vote"))
            .when(is_sql_line(F.col("message")), F.lit("sql"))
            .when(F.col("message") == REQUEST_MESSAGE, F.lit("request"))
            .otherwise(F.lit("other")))
    return details.withColumn("kind", kind)
