"""Consecutive 1-based numbering, over a whole DataFrame or within groups.

``row_number() over (partition by k order by ...)`` sorts each group inside
one task, so one dominant group (or the whole table, without a partition
key) becomes one straggler.  Here rows are range-partitioned on (keys,
order) and sorted in parallel, so a large group spans several tasks; each
task numbers its own rows, and per-(group, range) offsets are added back.
The offset table has one row per group and range partition it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import store


def group_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     name: str, num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the row's 1-based position within its ``keys`` group
    in ``order`` (NULLs last).  With no keys, the position over all rows.

    ``order`` should be a total order within a group; ties are numbered in an
    arbitrary but consistent way.
    """
    ocols = [(F.col(c) if isinstance(c, str) else c) for c in order]
    ocols = [c.asc_nulls_last() for c in ocols]
    kcols = [F.col(k) for k in keys]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: the ranges come from samples, so planning them again for the
    # sizes could cut elsewhere.
    ranged = store(df.repartitionByRange(n, *kcols, *ocols)
                   .withColumn("__part", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part", *keys).orderBy(*ocols)))
    sizes = ranged.groupBy("__part", *keys).agg(F.count(F.lit(1)).alias("__size"))
    before = (Window.partitionBy(*keys).orderBy("__part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__part", *keys, F.sum("__size").over(before).alias("__offset"))
    if keys:
        # NULL-safe key match: NULL keys form a group of their own.
        right = offsets.select(F.col("__part").alias("__opart"),
                               *[F.col(k).alias(f"__ok{i}") for i, k in enumerate(keys)],
                               "__offset")
        cond = local["__part"] == right["__opart"]
        for i, k in enumerate(keys):
            cond = cond & local[k].eqNullSafe(right[f"__ok{i}"])
        numbered = local.join(right, cond, "left").drop(
            "__opart", *[f"__ok{i}" for i in range(len(keys))])
    else:
        numbered = local.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(
        name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).cast("long")
    ).drop("__part", "__local", "__offset")


def global_row_number(df: DataFrame, order: Sequence[str | Column], name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the row's 1-based position in ``order`` over all rows.

    The offset table has one row per range partition, a size bounded by the
    partition count, so it is broadcast.
    """
    return group_row_number(df, [], order, name, num_partitions)
