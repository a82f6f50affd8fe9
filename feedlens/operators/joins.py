"""Join operators: ID-prefix join, time-band join and backward as-of join.

A NULL key can never match, but hash partitioning would send every
NULL-keyed left row to the one partition that hash(NULL) selects, a hot
task when many rows lack a key.  So NULL keys are replaced by a per-row
hash ("salt") that spreads them over all partitions, and an explicit
not-NULL test in the join condition keeps them from matching anything.
The input is read once; nothing is split and unioned back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _salted(key: Column, salt_of: DataFrame) -> Column:
    """``key``, or for a NULL key a spread-out text derived from the row."""
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in salt_of.columns]).cast("string"))
    return F.coalesce(key, salt)


def prefix_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                length: int = 36, right_columns: Sequence[str] | None = None) -> DataFrame:
    """Left outer join on the first ``length`` characters of two ID columns.

    A shorter ID is compared whole; NULL IDs never match.  Returns the left
    columns plus ``right_columns`` (default: all right columns), one row per
    matching pair, or one row with NULL right columns when nothing matches.

    Pairs come from an inner join, in which adaptive execution can split a
    prefix with very many rows on either side; left rows without a partner
    are added by an anti-join on the distinct right prefixes.
    """
    right_columns = list(right_columns or right.columns)
    prefix = F.substring(F.col(left_key), 1, length)
    rhs = right.where(F.col(right_key).isNotNull()).select(
        F.substring(F.col(right_key), 1, length).alias("__rk"), *right_columns)
    pairs = left.withColumn("__lk", prefix).join(rhs, F.col("__lk") == F.col("__rk")).drop("__lk", "__rk")
    alone = left.withColumn("__lk", _salted(prefix, left)).join(
        rhs.select("__rk").distinct(), F.col("__lk") == F.col("__rk"), "left_anti").drop("__lk")
    nothing = {c: F.lit(None).cast(right.schema[c].dataType) for c in right_columns}
    return pairs.unionByName(alone.withColumns(nothing))


def _bucket(micros: Column, width: int) -> Column:
    return F.floor(micros / F.lit(width))


def interval_join(left: DataFrame, right: DataFrame, by: str, left_time: str,
                  right_time: str, lookback_seconds: float = 600,
                  right_columns: Mapping[str, str] | None = None) -> DataFrame:
    """Left outer join: same ``by`` value, right time in [lt - lookback, lt].

    Both bounds are inclusive.  The equality key is refined with a time
    bucket as wide as the lookback (right rows are copied into their own and
    the following bucket), so a busy ``by`` value is spread over many tasks
    instead of forming one huge join partition.  ``right_columns`` maps
    output name -> right column (default: every right column, same name).
    """
    right_columns = dict(right_columns or {c: c for c in right.columns})
    width = max(int(lookback_seconds * MICROS_PER_SECOND), MICROS_PER_SECOND)
    lb = int(lookback_seconds * MICROS_PER_SECOND)
    lt = F.unix_micros(F.col(left_time))
    ok = F.col(by).isNotNull() & lt.isNotNull()
    lhs = (left.withColumn("__lt", lt).withColumn("__ok", ok)
           .withColumn("__lby", F.when(ok, F.col(by).cast("string")).otherwise(_salted(F.lit(None).cast("string"), left)))
           .withColumn("__b", F.when(ok, _bucket(F.col("__lt"), width)).otherwise(F.lit(0))))
    rhs = (right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
           .select(F.col(by).cast("string").alias("__rby"),
                   F.unix_micros(F.col(right_time)).alias("__rt"),
                   *[F.col(src).alias(dst) for dst, src in right_columns.items()])
           .withColumn("__rb", F.explode(F.array(_bucket(F.col("__rt"), width),
                                                 _bucket(F.col("__rt"), width) + 1))))
    cond = ((lhs["__lby"] == rhs["__rby"]) & (lhs["__b"] == rhs["__rb"]) & lhs["__ok"]
            & (rhs["__rt"] >= lhs["__lt"] - F.lit(lb)) & (rhs["__rt"] <= lhs["__lt"]))
    return lhs.join(rhs, cond, "left").drop("__lt", "__ok", "__lby", "__b", "__rby", "__rt", "__rb")


def asof_join(left: DataFrame, right: DataFrame, by: str, left_time: str,
              right_time: str, tolerance_seconds: float = 600,
              right_columns: Mapping[str, str] | None = None,
              tie_order: Sequence[str] = ()) -> DataFrame:
    """Backward as-of join: per left row, the latest right row with the same
    ``by`` value and right time in [lt - tolerance, lt] (both inclusive).

    Ties on time go to the greatest ``tie_order`` values.  One output row per
    left row; right columns are NULL without a match or when the left key or
    time is NULL.

    Plan: one shuffle and one sort.  Left and right rows are unioned and
    partitioned by (key, time bucket of tolerance width); right rows are
    copied into the next bucket as well, so every candidate of a left row
    sits in its partition.  A running ``last(..., ignorenulls)`` in time
    order (right rows first at equal times) yields the latest candidate.
    Partitioning by bucket keeps one busy key from becoming one task.
    """
    right_columns = dict(right_columns or {c: c for c in right.columns if c != by})
    tol = int(tolerance_seconds * MICROS_PER_SECOND)
    width = max(tol, MICROS_PER_SECOND)
    left_cols = left.columns
    lt = F.unix_micros(F.col(left_time))
    ok = F.col(by).isNotNull() & lt.isNotNull()
    # Left rows without key or time get a spread-out partition of their own
    # (NULL key, salted bucket) where no right row can be.
    lrows = left.select(
        F.when(ok, F.col(by).cast("string")).alias("__k"),
        F.when(ok, _bucket(lt, width)).otherwise(F.xxhash64(*[F.col(c) for c in left_cols])).alias("__b"),
        lt.alias("__t"), F.lit(1).alias("__side"),
        *[F.lit(None).alias(f"__o{i}") for i in range(len(tie_order))],
        F.struct(*[F.col(c) for c in left_cols]).alias("__l"))

    payload = F.struct(F.unix_micros(F.col(right_time)).alias("__rt"),
                       *[F.col(src).alias(dst) for dst, src in right_columns.items()])
    rb = _bucket(F.unix_micros(F.col(right_time)), width)
    rhs = (right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
           .select(F.col(by).cast("string").alias("__k"),
                   F.explode(F.array(rb, rb + 1)).alias("__b"),
                   F.unix_micros(F.col(right_time)).alias("__t"),
                   F.lit(0).alias("__side"),
                   *[F.col(c).alias(f"__o{i}") for i, c in enumerate(tie_order)],
                   payload.alias("__r")))
    rhs = rhs.withColumn("__l", F.lit(None).cast(lrows.schema["__l"].dataType))
    lrows = lrows.withColumn("__r", F.lit(None).cast(rhs.schema["__r"].dataType))
    for i, c in enumerate(tie_order):
        lrows = lrows.withColumn(f"__o{i}", F.col(f"__o{i}").cast(rhs.schema[f"__o{i}"].dataType))
    union = rhs.unionByName(lrows)
    w = (Window.partitionBy("__k", "__b")
         .orderBy("__t", "__side", *[f"__o{i}" for i in range(len(tie_order))])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.last("__r", ignorenulls=True).over(w)
    matched = (union.withColumn("__m", latest).where(F.col("__side") == 1)
               .withColumn("__m", F.when(F.col("__k").isNotNull()
                                         & (F.col("__m.__rt") >= F.col("__t") - F.lit(tol)),
                                         F.col("__m"))))
    return matched.select("__l.*", *[F.col(f"__m.{dst}").alias(dst) for dst in right_columns])
