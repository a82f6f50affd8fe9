"""Grouping disliked questions that use nearly the same words.

Nodes are distinct normalised questions; two are linked when their token
sets have Jaccard similarity >= threshold; groups are connected components.

Candidate pairs come from prefix filtering, the standard exact method for
set-similarity joins: with tokens ordered rarest first, two sets with
Jaccard >= t must share a token among the first |A| - ceil(t|A|) + 1 tokens
of each.  So only rare tokens are joined on, and a pair is verified exactly
once.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.feedback import NEGATIVE, normalise_text
from feedlens.operators.components import connected_components
from feedlens.session import store

TOKEN_REGEX = r"[\p{L}\p{Nd}]+"
JACCARD_THRESHOLD = 0.8


def tokens(c):
    """Distinct maximal runs of Unicode letters or digits."""
    return F.array_distinct(F.regexp_extract_all(c, F.lit(TOKEN_REGEX), 0))


def similarity_edges(nodes: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Pairs (a, b), a < b, of nodes (node, toks) with Jaccard >= threshold."""
    exploded = nodes.select("node", F.explode("toks").alias("tok"))
    freq = exploded.groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    ranked = (exploded.join(freq, "tok")
              .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("node")))
              .withColumn("pos", F.row_number().over(
                  Window.partitionBy("node").orderBy("df", "tok"))))
    prefix_len = (F.col("size") - F.ceil(F.col("size") * F.lit(threshold)) + F.lit(1))
    prefix = ranked.where(F.col("pos") <= prefix_len).select("tok", "node", "size")
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = (a.join(b, (F.col("a.tok") == F.col("b.tok")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("b.size") >= F.col("a.size") * F.lit(threshold))
                   & (F.col("a.size") >= F.col("b.size") * F.lit(threshold)))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    ta = nodes.select(F.col("node").alias("a"), F.col("toks").alias("ta"))
    tb = nodes.select(F.col("node").alias("b"), F.col("toks").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    return (cand.join(ta, "a").join(tb, "b")
            .where(inter.cast("double") >= F.lit(threshold) * union.cast("double"))
            .select("a", "b"))


def negative_utterance_groups(feedback: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Per distinct normalised disliked question: its group, group size, rows."""
    keyed = (feedback.where((F.col("feedback_category") == NEGATIVE) & F.col("utterance").isNotNull())
             .select(normalise_text(F.col("utterance")).alias("node"))
             .where(F.col("node") != ""))
    counts = store(keyed.groupBy("node").agg(F.count(F.lit(1)).alias("n")), "questions")
    nodes = counts.select("node", tokens(F.col("node")).alias("toks"))
    edges = similarity_edges(nodes, threshold)
    linked = connected_components(edges)
    comps = nodes.select("node").join(linked, "node", "left").withColumn("label", F.coalesce("label", "node"))
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "label").join(counts, "node")
            .select(F.col("node").alias("utterance_norm"), F.col("label").alias("group_id"),
                    "group_size", "n"))
