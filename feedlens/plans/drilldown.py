"""Drill-down from thumbs-down votes to the log rows of their request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.feedback import NEGATIVE, sentiment
from feedlens.operators.ranking import first_per_group
from feedlens.operators.sequence import group_row_number
from feedlens.plans.details import feedback_events

VOTE_KEYS = ["feedback_ecid", "parent_ecid"]


def negative_votes(details: DataFrame) -> DataFrame:
    """Distinct (ecid, parent_ecid) of thumbs-down votes having both IDs."""
    votes = feedback_events(details).where(
        (sentiment(F.col("feedback"), F.col("feedback_category")) == NEGATIVE)
        & F.col("ecid").isNotNull() & F.col("parent_ecid").isNotNull())
    return votes.select(F.col("ecid").alias("feedback_ecid"), "parent_ecid").distinct()


def _trace_rows(details: DataFrame, exact: bool, prefix_length: int) -> DataFrame:
    votes = negative_votes(details)
    key = (lambda c: c) if exact else (lambda c: F.substring(c, 1, prefix_length))
    v = votes.withColumn("__key", key(F.col("parent_ecid")))
    rows = (details.where(F.col("ecid").isNotNull())
            .select(key(F.col("ecid")).alias("__key"), "doc_id", "event_time", "ecid", "message"))
    return v.join(rows, "__key").drop("__key")


def trace_feedback(details: DataFrame, exact: bool = False, prefix_length: int = 36) -> DataFrame:
    """Every thumbs-down with the log rows of its request, numbered by step
    (event_time, ecid, message ascending, NULLs last).

    Rows match when their ecid agrees with the vote's parent_ecid in the first
    ``prefix_length`` characters, or entirely with ``exact``.
    """
    trace = _trace_rows(details, exact, prefix_length)
    numbered = group_row_number(trace, VOTE_KEYS, ["event_time", "ecid", "message", "doc_id"], "step")
    return numbered.select(*VOTE_KEYS, F.col("step").cast("int"), "event_time", "ecid", "message")


# Step order of a trace; doc_id makes it total, so repeated documents are
# separate steps.
STEP_ORDER = [("event_time", True), ("ecid", True), ("message", True), ("doc_id", True)]


def next_event(details: DataFrame, exact: bool = False, prefix_length: int = 36) -> DataFrame:
    """Per thumbs-down: the request's first row time and the row after it,
    which is expected to hold the generated SQL (NULL if the trace has one row).
    """
    steps = first_per_group(_trace_rows(details, exact, prefix_length), VOTE_KEYS, STEP_ORDER, 2, "step")
    at = lambda step, column: F.max(F.when(F.col("step") == step, F.col(column)))
    return steps.groupBy(*VOTE_KEYS).agg(at(1, "event_time").alias("anchor_time"),
                                         at(2, "event_time").alias("next_time"),
                                         at(2, "message").alias("next_message"))
