import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.operators.components import connected_components
from feedlens.operators.joins import asof_join, interval_join, prefix_join
from feedlens.operators.ranking import first_per_group
from feedlens.operators.sequence import global_row_number, group_row_number
from feedlens.sources.files import number_rows

LEFT = "lid int, k string, t timestamp"
RIGHT = "k string, t timestamp, msg string"


def _ts(sec):
    import datetime as dt
    return None if sec is None else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=sec)


rows_l = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                            st.one_of(st.none(), st.integers(0, 3000))), max_size=25)
rows_r = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                            st.one_of(st.none(), st.integers(0, 3000)),
                            st.sampled_from(["m1", "m2", "m3"])), max_size=25)


@settings(max_examples=8, deadline=None)
@given(rows_l, rows_r)
def test_asof_equals_band_join_then_latest(spark, lrows, rrows):
    left = spark.createDataFrame([(i, k, _ts(t)) for i, (k, t) in enumerate(lrows)], LEFT)
    right = spark.createDataFrame([(k, _ts(t), m) for k, t, m in rrows], RIGHT)
    got = {r.lid: (r.rt, r.rmsg) for r in asof_join(
        left, right, "k", "t", "t", tolerance_seconds=600,
        right_columns={"rt": "t", "rmsg": "msg"}, tie_order=["msg"]).collect()}
    band = interval_join(left, right, "k", "t", "t", lookback_seconds=600,
                         right_columns={"rt": "t", "rmsg": "msg"})
    w = Window.partitionBy("lid").orderBy(F.desc_nulls_last("rt"), F.desc_nulls_last("rmsg"))
    want = {r.lid: (r.rt, r.rmsg) for r in band.withColumn("rn", F.row_number().over(w))
            .where("rn = 1").collect()}
    assert got == want
    assert len(got) == len(lrows)


def test_interval_join_brute_force(spark):
    rnd = random.Random(3)
    lrows = [(i, rnd.choice("ab"), _ts(rnd.randint(0, 4000))) for i in range(60)]
    rrows = [(rnd.choice("ab"), _ts(rnd.randint(0, 4000)), f"m{i}") for i in range(60)]
    left, right = spark.createDataFrame(lrows, LEFT), spark.createDataFrame(rrows, RIGHT)
    got = sorted((r.lid, r.msg) for r in interval_join(left, right, "k", "t", "t", 600,
                                                        {"msg": "msg"}).collect())
    want = []
    for lid, k, t in lrows:
        hits = [m for rk, rt, m in rrows if rk == k and t - _ts(600) + _ts(0) <= rt <= t]
        want += [(lid, m) for m in hits] or [(lid, None)]
    assert got == sorted(want, key=lambda x: (x[0], x[1] or ""))


def test_second_row_per_group(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", None]), rnd.choice([None, 1, 2, 3]), rnd.choice([None, "p", "q"]),
             rnd.choice([None, 5, 6]), i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, a int, b string, c int, id int")
    order = [("a", False), ("b", True), ("c", False), ("id", True)]
    got = {r.g: r.id for r in first_per_group(df, ["g"], order, n=2).where("place = 2").collect()}
    last = lambda v, sign=1: (v is None, 0 if v is None else sign * v)
    place = lambda r: (last(r[1], -1), r[2] is None, r[2] or "", last(r[3], -1), r[4])
    assert got == {g: sorted((r for r in rows if r[0] == g), key=place)[1][4] for g in ("x", "y", None)}


def test_row_numbers(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    grouped = {r.id: r.n for r in group_row_number(df, ["g"], ["v", "id"], "n", 4).collect()}
    for g in ["a", "b", "c", None]:
        ids = [i for gg, v, i in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))]
        assert [grouped[i] for i in ids] == list(range(1, len(ids) + 1))
    whole = {r.id: r.n for r in global_row_number(df, ["v", "id"], "n", 4).collect()}
    ids = [i for _, _, i in sorted(rows, key=lambda r: (r[1], r[2]))]
    assert [whole[i] for i in ids] == list(range(1, len(rows) + 1))


def test_prefix_join_brute_force(spark):
    rnd = random.Random(11)
    keys = ["A" * 36 + "x", "B" * 36, "C", "D", None]
    lrows = [(i, rnd.choice(keys)) for i in range(40)]
    rrows = [(rnd.choice(["A" * 36 + "y"] * 8 + ["B" * 36, "C", None]), i) for i in range(120)]
    got = prefix_join(spark.createDataFrame(lrows, "lid int, pk string"),
                      spark.createDataFrame(rrows, "rk string, rid int"), "pk", "rk")
    want = []
    for lid, pk in lrows:
        found = [rid for rk, rid in rrows if pk and rk and pk[:36] == rk[:36]]
        want += [(lid, rid) for rid in found or [-1]]
    assert sorted((r.lid, r.rid if r.rid is not None else -1) for r in got.collect()) == sorted(want)


def test_numbers_are_distinct_on_a_large_table(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    for numbered in (global_row_number(rows, ["v"], "n"), number_rows(rows, 0).withColumnRenamed("doc_id", "n")):
        top, distinct = numbered.agg(F.max("n"), F.count_distinct("n")).first()
        assert (top, distinct) == (400_000, 400_000)


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select((F.col("id") + 7).alias("a"), (F.col("id") + 8).alias("b"))
    extra = spark.createDataFrame([(900, 901), (901, 901), (None, 3)], "a long, b long")
    got = {r.node: r.label for r in connected_components(edges.unionByName(extra)).collect()}
    assert got == {i: 7 for i in range(7, 308)} | {900: 900, 901: 900}


