"""Connected components of a graph given as an edge table.

Alternates the two star operations of Kiveris et al. ("Connected Components
in MapReduce and Beyond"): every node's neighbours are re-attached to the
smallest node near it until each component is one star around its smallest
node.  The number of rounds grows with the logarithm of the component size,
and a round is two aggregations and two joins over the edges, so no task
ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import store


def _centres(edges: DataFrame) -> DataFrame:
    """Per u: the smallest of u and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (u, v) with v < u."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (both.join(_centres(both), "u").where(F.col("v") > F.col("u"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    near = large.join(_centres(large), "u")
    moved = near.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(near.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, label) for every node of an edge ``a``-``b``; label is the
    smallest node of its component.  NULL ends, loops and repeated edges are
    ignored; nodes without another end are not returned.
    """
    now = store(edges.where(F.col(a) != F.col(b))
                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    state, before = _state(now), None
    while state != before:
        now = store(_round(now), "edges")
        state, before = _state(now), state
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return stars.unionByName(stars.select(F.col("label").alias("node"), "label").distinct())
