"""Approximate answers from mergeable, bounded-memory summaries.

Each summary is built per task and merged, so the work is one pass with a
small shuffle whatever the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.feedback import NEGATIVE, utc_day

HLL_LG_K = 14          # HLL sketch size: 2**14 registers, ~0.8% standard error
QUANTILE_ACCURACY = 10_000   # rank error of percentile_approx: 1/accuracy
ITEMS_TRACKED = 10_000       # counters of the frequent-items sketch


def approx_distinct_users_per_day(details: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day of event_time: estimated distinct non-NULL user_id values.

    Built from HLL sketches (hll_sketch_agg), which merge across tasks and
    could be stored per day and unioned over any range of days.
    """
    return (details.where(F.col("event_time").isNotNull())
            .groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
                 .cast("double").alias("users_est")))


def elapsed_time_quantiles(feedback: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per data model: row count and approximate p50, p90, p99 of elapsed_time."""
    q = F.percentile_approx("elapsed_time", [0.5, 0.9, 0.99], accuracy)
    return (feedback.where(F.col("elapsed_time").isNotNull())
            .groupBy("datamodel_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("datamodel_name", "n", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))


def approx_top_negative_patterns(feedback: DataFrame, support: float = 0.0075,
                                 tracked: int = ITEMS_TRACKED) -> DataFrame:
    """LSQL hashes with the most thumbs-down and their estimated counts.

    Hashes whose estimate reaches ``support`` x N are reported, N the number of
    thumbs-down with a hash.  With the default sketch size an estimate is off
    by at most about N / 4,600, so every hash above 1% of N is reported and
    none below 0.5%.
    """
    negative = feedback.where((F.col("feedback_category") == NEGATIVE) & F.col("lsql_hash").isNotNull())
    # Twice as many items as can reach the support.
    top = F.expr(f"approx_top_k(lsql_hash, {2 * math.ceil(1 / support)}, {tracked})")
    return (negative.agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
            .select("n", F.inline("top").alias("lsql_hash", "n_est"))
            .where(F.col("n_est") >= F.col("n") * F.lit(support)).drop("n"))
