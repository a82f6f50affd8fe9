"""Nearest vectors against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm.nearest_vectors import nearest_vectors
from feedlens.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall(spark):
    table = read_table(spark, data_dir("sf0.1"), "embeddings")
    rows = table.orderBy("vec_id").collect()
    ids, v = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    asked = np.flatnonzero(ids % 20 == 0)
    near = v[asked] @ v.T
    near[np.arange(len(asked)), asked] = -np.inf
    want = {ids[q]: set(ids[np.argsort(-s)[:20]]) for q, s in zip(asked, near)}
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
        assert abs(r.score - v[ids == r.query_id][0] @ v[ids == r.vec_id][0]) < 1e-12
    assert np.mean([len({x[1] for x in got[q]} & want[q]) / 20 for q in want]) >= 0.9
    assert all([x[0] for x in sorted(rows)] == list(range(1, 21)) for rows in got.values())


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], "x"), (1, [1.0, 0.0], "x"), (2, [0.0, 0.0], "x"), (3, None, "x"), (4, [nan, 1.0], "x"),
            (5, [inf, 1.0], "x"), (6, [None, 1.0], "x"), (7, [1.0, 0.0], "x"), (8, [-1.0, 0.5], None)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 7, 1.0), (0, 3, 8, -1.0)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_of_many_copies_the_smallest_ids_are_found(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 0.0, 0.0], "x") for i in range(3000)]
    rows += [(3000 + i, v.tolist(), "x") for i, v in enumerate(rng.normal(size=(300, 3)) * 0.1)]
    rng.shuffle(rows := np.array(rows, object))
    table = spark.createDataFrame([(int(a), list(b), c) for a, b, c in rows], SCHEMA)
    got = nearest_vectors(table, F.col("vec_id").isin(5, 2000)).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [i for i in range(21) if i != 5] + list(range(20))
