"""The first rows of each group by a multi-column order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                    n: int = 1, place: str = "place") -> DataFrame:
    """The first ``n`` rows per distinct ``keys``, numbered from 1 in ``place``.

    ``order`` is a list of (column, ascending) pairs, NULLs last in both
    directions; NULL keys form one group.  Spark trims every group to ``n``
    rows before the shuffle, so a hot key costs ``n`` rows per task.
    """
    by = [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c, ascending in order]
    return df.withColumn(place, F.row_number().over(Window.partitionBy(*keys).orderBy(*by))).where(F.col(place) <= n)
