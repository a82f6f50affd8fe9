"""The workbook's charts as stored counts that follow the votes that changed.

Each chart splits all rows of feedback_with_lsql by one item: the day, the data
model, the query pattern or the elapsed time.  When lines land, the old rows of
the affected vote groups are subtracted and their new rows added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.feedback import NEGATIVE, POSITIVE, UNKNOWN, utc_day
from feedlens.plans.refresh import refresh_table
from feedlens.sources.parted import PartedTable

ELAPSED_WIDTH_S = 60
COUNTS = {"n_positive": POSITIVE, "n_negative": NEGATIVE, "n_unknown": UNKNOWN}
KEY = ["report", "item"]
SCHEMA = "report string, item string, n_positive bigint, n_negative bigint, n_unknown bigint"


def report_counts(feedback: DataFrame) -> DataFrame:
    """(report, item, n_positive, n_negative, n_unknown) of rows of feedback_with_lsql."""
    bucket = (F.floor(F.col("elapsed_time") / ELAPSED_WIDTH_S) * ELAPSED_WIDTH_S).cast("long")
    items = {"day": utc_day(F.col("feedback_time")).cast("date"), "model": F.col("datamodel_name"),
             "pattern": F.col("lsql_hash"), "elapsed": bucket}
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("report"), item.cast("string").alias("item"))
                              for name, item in items.items()]))
    return (feedback.select("feedback_category", each).groupBy(*KEY)
            .agg(*[F.count_if(F.col("feedback_category") == kind).alias(name) for name, kind in COUNTS.items()]))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEY).agg(*[F.sum(n).alias(n) for n in COUNTS])


def refresh_reports(reports: PartedTable, feedback: PartedTable, details: DataFrame, new_details: DataFrame, version: int) -> None:
    """Brings the stored feedback and the reports over it to ``version``, in
    which ``new_details`` have landed; ``details`` hold them already.

    Only parts with changed votes or counts are written.  An item without rows
    disappears.  After a crash the same call finishes the update.
    """
    old, new = refresh_table(feedback, details, new_details, version)
    less = report_counts(old).select(*KEY, *[(-F.col(n)).alias(n) for n in COUNTS])
    changes = _summed(report_counts(new).unionByName(less)).where(" OR ".join(f"{n} <> 0" for n in COUNTS)).checkpoint()
    parts = reports.parts_of(changes)
    counts = _summed(reports.read(parts, before=version).unionByName(changes))
    reports.replace(counts.where(" OR ".join(f"{n} <> 0" for n in COUNTS)), parts, version)
