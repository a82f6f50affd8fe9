"""Hints for tuning the assistant, from questions and the SQL they led to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.feedback import NEGATIVE, POSITIVE, normalise_text
from feedlens.plans.similar_utterances import tokens
from feedlens.session import store

# Three quoted names joined by dots, as in "Sales"."Region"."Region Name".
COLUMN_REFERENCE = r'"[^"]+"\."[^"]+"\."[^"]+"'

# Least similarities to look for, one after the other.  Binary fractions, so
# that their products with set sizes are exact.
SIMILARITY_STEPS = (0.75, 0.375, 0.0)

QUESTION = ["datamodel_name", "utterance_norm"]


def synonym_candidates(feedback: DataFrame) -> DataFrame:
    """Which data columns the SQL uses for each word of the questions.

    One row per word and column reference that occur together: the rows with
    both (n), those liked and disliked, and lift, how much more often they
    meet than independent ones would.  Rows with the same words and columns
    are summed up before pairs are formed.
    """
    references = F.regexp_extract_all("lsql", F.lit(COLUMN_REFERENCE), F.lit(0))
    of = lambda kind: F.count_if(F.col("feedback_category") == kind)
    groups = store(
        feedback.where(F.col("utterance").isNotNull() & F.col("lsql").isNotNull())
        .groupBy(F.array_sort(tokens(normalise_text(F.col("utterance")))).alias("words"),
                 F.array_sort(F.array_distinct(references)).alias("column_refs"))
        .agg(F.count(F.lit(1)).alias("n"), of(POSITIVE).alias("n_positive"), of(NEGATIVE).alias("n_negative")),
        "questions")
    total = groups.agg(F.sum("n")).first()[0] or 0

    def rows_with(column: str, name: str) -> DataFrame:
        return groups.select(F.explode(column).alias(name), "n").groupBy(name).agg(F.sum("n").alias(f"{name}_rows"))

    counts = ["n", "n_positive", "n_negative"]
    pairs = (groups.select(F.explode("words").alias("word"), "column_refs", *counts)
             .select("word", F.explode("column_refs").alias("column_ref"), *counts)
             .groupBy("word", "column_ref").agg(*[F.sum(c).alias(c) for c in counts]))
    lift = (F.col("n") * F.lit(float(total))) / (F.col("word_rows").cast("double") * F.col("column_ref_rows"))
    return (pairs.join(rows_with("words", "word"), "word").join(rows_with("column_refs", "column_ref"), "column_ref")
            .select("word", "column_ref", *counts, lift.alias("lift")))


def _questions(feedback: DataFrame) -> DataFrame:
    """Distinct normalised questions per data model: disliked rows, the latest
    liked SQL, and the question's words, those rarest in the model first."""
    liked = (F.col("feedback_category") == POSITIVE) & F.col("lsql").isNotNull()
    latest = F.struct(F.col("feedback_time").isNull().alias("untimed"),
                      (-F.unix_micros("feedback_time")).alias("age"), "lsql")
    asked = store(
        feedback.where(F.col("utterance").isNotNull() & F.col("datamodel_name").isNotNull())
        .withColumn("utterance_norm", normalise_text(F.col("utterance"))).where("utterance_norm != ''")
        .groupBy(*QUESTION)
        .agg(F.count_if(F.col("feedback_category") == NEGATIVE).alias("n_negative"),
             F.min(F.when(liked, latest))["lsql"].alias("liked_lsql")), "questions")
    words = asked.select(*QUESTION, F.explode(tokens(F.col("utterance_norm"))).alias("word"))
    uses = words.groupBy("datamodel_name", "word").agg(F.count(F.lit(1)).alias("uses"))
    ordered = (words.join(uses, ["datamodel_name", "word"]).groupBy(*QUESTION)
               .agg(F.array_sort(F.collect_list(F.struct("uses", "word")))["word"].alias("words")))
    return store(asked.join(ordered, QUESTION, "left"), "questions")


def _most_similar(asked: DataFrame, liked: DataFrame, least: float) -> DataFrame:
    """Per asked question the liked one of greatest Jaccard similarity, if that
    is at least ``least``.  Two such sets share one of the first
    size - ceil(least * size) + 1 words of each, so only those are joined on."""
    def first_words(questions: DataFrame, text: str, words: str) -> DataFrame:
        size = F.size("words")
        return questions.select(
            "datamodel_name", F.col("utterance_norm").alias(text), F.col("words").alias(words),
            F.explode(F.slice("words", F.lit(1), (size - F.ceil(size * F.lit(least)) + 1).cast("int"))).alias("word"))

    similarity = F.size(F.array_intersect("own", "other")) / F.size(F.array_union("own", "other"))
    return (first_words(asked, "utterance_norm", "own")
            .join(first_words(liked, "liked_utterance", "other"), ["datamodel_name", "word"])
            .where((F.size("own") * F.lit(least) <= F.size("other")) & (F.size("other") * F.lit(least) <= F.size("own")))
            .withColumn("similarity", similarity).where(F.col("similarity") >= F.lit(least))
            .groupBy(*QUESTION).agg(F.min(F.struct((-F.col("similarity")).alias("less"), "liked_utterance")).alias("best"))
            .select(*QUESTION, "best.liked_utterance", (-F.col("best.less")).alias("similarity")))


def closest_liked_answer(feedback: DataFrame) -> DataFrame:
    """For each disliked question the most similar liked one on the same data
    model, with its SQL; NULL if no liked question shares a word.

    Close matches are looked for first, by rare words; only questions without
    one are compared by more common words.
    """
    questions = _questions(feedback)
    disliked = questions.where("n_negative > 0")
    liked = questions.where("liked_lsql IS NOT NULL")
    left, found = disliked, []
    for least in SIMILARITY_STEPS:
        found.append(store(_most_similar(left, liked, least), "matches"))
        left = left.join(found[-1], QUESTION, "left_anti")
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    answers = liked.select("datamodel_name", F.col("utterance_norm").alias("liked_utterance"), "liked_lsql")
    matches = matches.join(answers, ["datamodel_name", "liked_utterance"])
    return (disliked.select(*QUESTION, "n_negative").join(matches, QUESTION, "left")
            .select(*QUESTION, "n_negative", "liked_utterance", "similarity", "liked_lsql"))
