"""Near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its 5-word shingles.  Every tree of the join
splits the documents again and again on one minwise token that the node
itself picks, so two sets of similarity s stay together through d levels
with probability s^d.  Nodes that have become small are compared
exhaustively on the full sets; larger ones are split further, and what is
still large at the deepest level is compared block by block.  Trees with
minwise tokens of their own, so independent ones, repeat this until a pair of similarity 0.8 is missed with a probability
below 0.001 (see ``recall``).

Identical sets are joined first and take part once, so thousands of copies
cost as much as one.  A node yields only the links that connect its
documents, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.shingles import WordHasher, mix, shingle_sets
from feedlens.operators.components import connected_components
from feedlens.session import store
from feedlens.sources.tables import read_table

TREES = 24
FIRST_DEPTH = 3
LAST_DEPTH = 6
# Minwise tokens among which a node picks, for each tree and level.
TOKENS = 2
NODE_LIMIT = 1000

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, paths array<array<long>>"


def recall(similarity: float, depth: int = FIRST_DEPTH, trees: int = TREES) -> float:
    """Chance that two sets meet in at least one compared node."""
    return 1 - (1 - similarity ** depth) ** trees


def _paths(sets: list[np.ndarray]) -> np.ndarray:
    """Node ids of non-empty sets, shape (sets, trees, compared depths)."""
    flat = np.concatenate(sets)
    begin = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    odd = mix(np.arange(1, TREES * LAST_DEPTH * TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    minwise = np.stack([np.minimum.reduceat(mix(flat * k), begin) for k in odd], axis=1)
    out = np.empty((len(sets), TREES, LAST_DEPTH - FIRST_DEPTH + 1), np.uint64)
    rows = np.arange(len(sets))
    for tree in range(TREES):
        node = np.full(len(sets), mix(np.array([tree + 1000], np.uint64))[0])
        for depth in range(1, LAST_DEPTH + 1):
            own = (tree * LAST_DEPTH + depth - 1) * TOKENS
            token = own + (node % np.uint64(TOKENS)).astype(np.int64)
            node = mix(node ^ mix(minwise[rows, token] + np.uint64(depth)))
            if depth >= FIRST_DEPTH:
                out[:, tree, depth - FIRST_DEPTH] = node
    return out


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sets = shingle_sets(part.column(1), hasher)
            filled = [i for i, s in enumerate(sets) if len(s)]
            paths = [None] * len(sets)
            if filled:
                for i, p in zip(filled, _paths([sets[i] for i in filled]).view(np.int64)):
                    paths[i] = p.tolist()
            yield pa.RecordBatch.from_arrays([
                part.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mix(s + np.uint64(1))).view(np.int64)) if len(s) else 0
                          for s in sets], pa.int64()),
                pa.array(paths, pa.list_(pa.list_(pa.int64()))),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "paths"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, nodes) to one row per node with the document's set."""
    hasher = WordHasher()
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            sets = shingle_sets(part.column(1), hasher)
            ids, nodes = part.column(0).to_pylist(), part.column(2).to_pylist()
            rows = [(n, i, s.tobytes()) for i, s, own in zip(ids, sets, nodes) for n in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.binary())], names=["node", "doc_id", "shingles"])


def link_node(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Compares all sets of a node; returns each one's smallest linked id.

    Two sets link if 100 * intersection >= percent * union.  Pairs that
    confirmed links have already connected are not compared again.
    """
    order = np.argsort(ids)
    ids, sets = ids[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    tokens, local = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.concatenate(([0], np.cumsum(size)))
    group = np.arange(len(ids))
    seen = np.zeros(len(tokens), bool)
    for i in range(len(ids) - 1):
        fits = 100 * np.minimum(size[i], size) >= percent * np.maximum(size[i], size)
        rest = np.flatnonzero((group != group[i]) & fits & (np.arange(len(ids)) > i))
        if not len(rest):
            continue
        own = local[begin[i]: begin[i + 1]]
        seen[own] = True
        common = np.array([np.count_nonzero(seen[local[begin[j]: begin[j + 1]]]) for j in rest])
        seen[own] = False
        for j in rest[100 * common >= percent * (size[i] + size[rest] - common)]:
            low, high = sorted((group[i], group[j]))
            group[group == high] = low
    out = np.empty(len(ids), np.int64)
    out[order] = ids[group]
    return out


def _small_nodes(reps: DataFrame, node_limit: int) -> DataFrame:
    """(node, doc_id): nodes of at least two and at most ``node_limit`` documents."""
    deepest = LAST_DEPTH - FIRST_DEPTH
    current = reps.select("doc_id", F.explode("paths").alias("path"))
    found = None
    for depth in range(deepest + 1):
        keyed = current.withColumn("node", F.col("path")[depth])
        sizes = keyed.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = store(keyed.join(sizes, "node"), "nodes")
        small = sized.where(F.col("n") <= node_limit).select("node", "doc_id")
        found = small if found is None else found.unionByName(small)
        current = sized.where(F.col("n") > node_limit)
        if current.isEmpty():
            return found
        if depth < deepest:
            current = current.select("doc_id", "path")
    # Nodes that never became small: every two blocks of them form a node.
    blocks = F.ceil(2 * F.col("n") / F.lit(node_limit)).cast("long")
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    pairs = (current.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"),
                     "doc_id"))
    return found.unionByName(pairs)


def _without_repeats(nodes: DataFrame) -> DataFrame:
    """Keeps one of the nodes that hold the same documents."""
    nodes = store(nodes.distinct(), "nodes")
    members = nodes.groupBy("node").agg(F.bit_xor(F.xxhash64("doc_id")).alias("x"),
                                        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"),
                                        F.count(F.lit(1)).alias("n"))
    kept = members.where("n > 1").groupBy("x", "y", "n").agg(F.min("node").alias("node")).select("node")
    return nodes.join(kept, "node", "left_semi")


def near_duplicate_groups(docs: DataFrame, percent: int = 85, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id that
    links of at least ``percent`` % similarity reach) and kept (it is that one).

    ``docs`` needs doc_id and text; other columns are ignored.  NULL, empty
    and wordless texts have no shingles and stay alone; a text of fewer than
    five words is one shingle.  Rows that repeat a doc_id come back repeated,
    in the group of the id.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = store(texts.mapInArrow(_sketch_batches, _SKETCH), "sketches")
    classes = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("same"), F.min_by("paths", "doc_id").alias("paths")))
    classes = store(classes, "classes")
    nodes = _without_repeats(_small_nodes(classes.select(F.col("same").alias("doc_id"), "paths"), node_limit))
    wanted = nodes.groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
    members = texts.join(wanted, "doc_id")

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in pdf["shingles"]]
        ids = pdf["doc_id"].to_numpy()
        root = link_node(ids, sets, percent)
        joined = ids != root
        return pd.DataFrame({"a": root[joined], "b": ids[joined]})

    links = (members.mapInArrow(_set_batches, "node long, doc_id long, shingles binary")
             .groupBy("node").applyInPandas(link, "a long, b long"))
    labels = connected_components(links)
    grouped = (sketches.drop("paths").join(classes.drop("paths"), ["set_a", "set_b"], "left")
               .withColumn("same", F.when(F.col("n_shingles") > 0, F.col("same")).otherwise(F.col("doc_id")))
               .join(labels.withColumnRenamed("node", "same"), "same", "left"))
    component = F.coalesce("label", "same")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"),
                          (component == F.col("doc_id")).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents at 85 % shingle similarity."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
