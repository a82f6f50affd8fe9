"""Approximate nearest vectors with a permutation index.

A vector is represented by the order in which a few hundred pivots are near
it.  It is posted in the inverted files of its nearest pivots; a query reads
the files of its own nearest ones, ranks what it finds there by footrule
distance (how far pivots have moved between the two orders) and compares the
best of them exactly.

Equal vectors are one entry of the index, which stands for the smallest ids
among them, so copies neither crowd out others nor each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import store
from feedlens.sources.tables import read_table

# Pivots are a sample of the vectors of this size, taken by a hash of vec_id.
PIVOTS = 128
# Inverted files a vector is posted in, and files a query reads.
POSTED = 6
READ = 32
# Share of each file that is compared exactly, and the least number of vectors.
RERANKED = 0.08
LEAST_RERANKED = 100
# Vectors, or queries, that one task takes of a file.
BLOCK_ROWS = 20_000


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding as doubles, without NULL, zero or non-finite ones."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("v"))
            .where(F.col("v").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("v", lambda x: x != 0)))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """The k vectors with the largest inner product for every query row.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id.  Returns query_id, rank (from 1), vec_id and score, the inner
    product in double precision; ties go to the smaller vec_id.  A query does
    not find its own row.  Vectors that are NULL, zero or hold NULL or
    non-finite components take no part.  Of fewer than k candidates all are
    returned.  Vectors of another length than the pivots' are left out.
    """
    every_row = store(_usable(vectors), "vectors")
    # No result needs more than the k + 1 smallest ids of equal vectors.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    groups = (every_row.distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1)
              .groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("copies")))
    usable = store(groups, "groups")
    members = store(every_row.where(is_query).join(usable.select("v", F.col("vec_id").alias("entry")), "v")
                    .select("vec_id", "entry"), "members")
    # A bounded sample: ``pivots`` rows reach the Spark driver.
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return usable.sparkSession.createDataFrame([], schema)
    width = len(sample[0][0])
    centres = np.array([r[0] for r in sample if len(r[0]) == width])
    n, posted, read = len(centres), min(POSTED, len(centres)), min(READ, len(centres))

    def order(batches):
        for pdf in batches:
            pdf = pdf[[len(v) == width for v in pdf["v"]]]
            if not len(pdf):
                continue
            v = np.stack(pdf["v"])
            near = np.argsort(-(v @ centres.T), axis=1, kind="stable")
            place = np.empty(near.shape, np.uint8 if n <= 256 else np.uint16)
            np.put_along_axis(place, near, np.arange(n, dtype=place.dtype)[None], axis=1)
            yield pd.DataFrame({"vec_id": pdf["vec_id"].to_numpy(), "v": [x.tobytes() for x in v],
                                "place": [p.tobytes() for p in place], "near": list(near[:, :read].astype(np.int32))})

    ordered = store(usable.select("vec_id", "v").mapInPandas(order, "vec_id long, v binary, place binary, near array<int>"), "orders")
    postings = ordered.withColumn("pivot", F.explode(F.slice("near", 1, posted)))
    asked = members.select(F.col("entry").alias("vec_id")).distinct()
    queries = store(ordered.join(asked, "vec_id", "left_semi"), "queries").withColumn("pivot", F.explode("near"))
    blocks = lambda df: {r[0]: 1 + r[1] // BLOCK_ROWS for r in df.groupBy("pivot").count().collect()}
    rows, asks = blocks(postings), blocks(queries)  # one number per pivot
    number = lambda found: F.coalesce(F.get(F.array(*[F.lit(found.get(p, 1)) for p in range(n)]), F.col("pivot")), F.lit(1))
    own = lambda found, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), number(found)).cast("int")
    every = lambda found: F.explode(F.sequence(F.lit(0), number(found) - 1))
    postings = postings.drop("near").withColumn("row_block", own(rows, 1)).withColumn("query_block", every(asks))
    queries = queries.drop("near").withColumn("query_block", own(asks, 2)).withColumn("row_block", every(rows))
    kind = np.uint8 if n <= 256 else np.uint16

    def search(asked: pd.DataFrame, file: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(file):
            ids = file["vec_id"].to_numpy()
            vectors = np.frombuffer(b"".join(file["v"]), np.float64).reshape(len(ids), width)
            places = np.frombuffer(b"".join(file["place"]), kind).reshape(len(ids), n).astype(np.int16)
            most = min(len(ids), max(LEAST_RERANKED, k + 1, int(RERANKED * len(ids))))
            for query, v, place in zip(asked["vec_id"], asked["v"], asked["place"]):
                moved = np.abs(places - np.frombuffer(place, kind).astype(np.int16)).sum(axis=1, dtype=np.int32)
                best = np.argpartition(moved, most - 1)[:most]
                score = np.einsum("ij,j->i", vectors[best], np.frombuffer(v, np.float64))
                top = np.lexsort((ids[best], -score))[:k + 1]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best][top], "score": score[top]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["pivot", "row_block", "query_block"]
    found = (queries.groupBy(*keys).cogroup(postings.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    copies = usable.select("vec_id", F.explode("copies").alias("id"))
    best = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), F.col("id").alias("vec_id"))))
    lists = (found.join(copies, "vec_id").groupBy(F.col("query_id").alias("entry"))
             .agg(F.slice(best, 1, k + 1).alias("best")))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (members.select(F.col("vec_id").alias("query_id"), "entry").join(lists, "entry")
            .select("query_id", F.posexplode(others).alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"),
                    (-F.col("b.far")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
