"""What changed for users: questions before and after a release, and reworded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.feedback import NEGATIVE, POSITIVE, normalise_text, satisfaction
from feedlens.operators.joins import interval_join
from feedlens.operators.ranking import first_per_group
from feedlens.plans.similar_utterances import tokens

DAY_SECONDS = 86_400


def _asked(feedback: DataFrame) -> DataFrame:
    """Timed rows of feedback_with_lsql with a data model and a question, normalised."""
    return (feedback.where("feedback_time IS NOT NULL AND datamodel_name IS NOT NULL AND utterance IS NOT NULL")
            .withColumn("utterance_norm", normalise_text(F.col("utterance"))).where("utterance_norm <> ''"))


def release_check(feedback: DataFrame, release_time) -> DataFrame:
    """Questions voted on before and since ``release_time``: satisfaction on both
    sides, the outcome, and whether a query pattern appeared that was not there."""
    before = F.col("feedback_time") < F.lit(release_time).cast("timestamp")
    count = lambda side, kind=F.lit(True): F.count_if(side & kind)
    is_positive, is_negative = F.col("feedback_category") == POSITIVE, F.col("feedback_category") == NEGATIVE
    # Patterns are counted first, so a question asked by everybody stays small.
    patterns = _asked(feedback).groupBy("datamodel_name", "utterance_norm", "lsql_hash").agg(*[
        count(side, kind).alias(f"{name}_{when}") for when, side in (("before", before), ("after", ~before))
        for name, kind in (("n", F.lit(True)), ("pos", is_positive), ("neg", is_negative))])
    sums = [F.sum(f"{name}_{when}").alias(f"{name}_{when}") for name in ("n", "pos", "neg") for when in ("before", "after")]
    new_sql = F.max(F.col("lsql_hash").isNotNull() & (F.col("n_before") == 0) & (F.col("n_after") > 0))
    both = (patterns.groupBy("datamodel_name", "utterance_norm").agg(*sums, new_sql.alias("new_sql"))
            .where("n_before > 0 AND n_after > 0")
            .withColumn("satisfaction_before", satisfaction(F.col("pos_before"), F.col("neg_before")))
            .withColumn("satisfaction_after", satisfaction(F.col("pos_after"), F.col("neg_after"))))
    change = F.col("satisfaction_after") - F.col("satisfaction_before")
    outcome = F.when(change > 0, "better").when(change < 0, "worse").when(change == 0, "same").otherwise("unknown")
    return both.select("datamodel_name", "utterance_norm", "n_before", "n_after", "satisfaction_before", "satisfaction_after",
                       outcome.alias("outcome"), "new_sql")


def successful_rephrasings(feedback: DataFrame, within_seconds: float = DAY_SECONDS) -> DataFrame:
    """Disliked questions that the same user reworded within a day and then
    liked, with the words dropped and added.

    ``feedback`` is feedback_with_lsql with feedback_ecid, which names its rows.
    Each disliked row comes with its earliest such question.
    """
    asked = _asked(feedback).where("user_id IS NOT NULL").withColumn("who", F.to_json(F.array("user_id", "datamodel_name")))
    side = lambda kind, name: asked.where(F.col("feedback_category") == kind).select(
        "who", F.col("feedback_time").alias(f"{name}_time"), F.col("utterance_norm").alias(f"{name}_utterance"),
        F.col("lsql").alias(f"{name}_lsql"), *(["user_id", "datamodel_name", "feedback_ecid"] if name == "disliked" else []))
    disliked = side(NEGATIVE, "disliked")
    pairs = interval_join(side(POSITIVE, "liked"), disliked, "who", "liked_time", "disliked_time", within_seconds,
                          {c: c for c in disliked.columns if c != "who"})
    old, new = tokens(F.col("disliked_utterance")), tokens(F.col("liked_utterance"))
    reworded = pairs.where((F.col("liked_time") > F.col("disliked_time")) & F.arrays_overlap(old, new)
                           & (F.col("liked_utterance") != F.col("disliked_utterance")))
    first = first_per_group(reworded, ["feedback_ecid"], [("liked_time", True), ("liked_utterance", True), ("liked_lsql", True)])
    return first.select("user_id", "datamodel_name", "disliked_time", "disliked_utterance", "disliked_lsql",
                        "liked_time", "liked_utterance", "liked_lsql", F.array_sort(F.array_except(old, new)).alias("words_dropped"),
                        F.array_sort(F.array_except(new, old)).alias("words_added"))
