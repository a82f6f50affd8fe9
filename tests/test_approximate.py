"""Sketch-based answers checked against exact counts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.functions.feedback import utc_day
from feedlens.plans.details import log_details
from feedlens.plans.sketches import approx_top_negative_patterns, elapsed_time_quantiles
from feedlens.sources.tables import read_table
from tests.conftest import data_dir


def test_distinct_users_within_five_percent(spark):
    d = data_dir("sf0.01")
    got = {r.day: r.users_est for r in jobs.approx_distinct_users_per_day(spark, d).collect()}
    details = log_details(read_table(spark, d, "raw_logs")).where(F.col("event_time").isNotNull())
    exact = {r.day: r.n for r in details.groupBy(utc_day(F.col("event_time")).alias("day"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_quantile_rank_bounds(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["m1", "m2", None]), rnd.choice([None, rnd.uniform(-100, 5000)]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "datamodel_name string, elapsed_time double")
    for r in elapsed_time_quantiles(df).collect():
        values = sorted(v for m, v in rows if m == r.datamodel_name and v is not None)
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_top_negative_patterns_guarantees(spark):
    rnd = random.Random(2)
    items = [f"h{int(rnd.paretovariate(0.6))}" for _ in range(60_000)] + [f"rare{i}" for i in range(20_000)]
    rows = [("negative", x) for x in items] + [("positive", "h1"), ("negative", None)]
    df = spark.createDataFrame(rows, "feedback_category string, lsql_hash string").repartition(6)
    got = {r.lsql_hash: r.n_est for r in approx_top_negative_patterns(df).collect()}
    exact, n = Counter(items), len(items)
    assert len(exact) > 10_000
    assert {x for x, c in exact.items() if c >= 0.01 * n} <= set(got)
    for x, estimate in got.items():
        assert exact[x] >= 0.005 * n and abs(estimate - exact[x]) <= 0.001 * n


def test_no_negative_patterns(spark):
    assert approx_top_negative_patterns(spark.createDataFrame([], "feedback_category string, lsql_hash string")).count() == 0
