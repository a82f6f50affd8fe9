"""feedback_with_lsql kept current over the live diagnostic stream.

Each micro-batch lands in the details table; then only the vote ECID groups that
it can affect are computed again, and only the parts of the stored result that
hold one of them are replaced.  Both writes are keyed by batch id and skipped
when already present, so a restart from the checkpoint neither loses nor repeats
a batch, and late lines revise earlier answers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.plans.refresh import refresh_table, stored_feedback
from feedlens.streaming.live import as_details, land_details, read_details


def read_feedback(spark: SparkSession, root: str) -> DataFrame:
    """The current stored result (twelve columns plus feedback_ecid)."""
    return stored_feedback(spark, os.path.join(root, "feedback_with_lsql")).read()


def start_feedback_refresh(service_log_stream: DataFrame, root: str, every: str = "1 minute",
                           available_now: bool = False) -> StreamingQuery:
    """Start keeping ``root``/feedback_with_lsql current; details are kept in
    ``root``/details and progress in ``root``/checkpoint."""
    details_path = os.path.join(root, "details")
    table = stored_feedback(service_log_stream.sparkSession, os.path.join(root, "feedback_with_lsql"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        land_details(batch, details_path, batch_id)
        landed = read_details(batch.sparkSession, details_path)
        refresh_table(table, as_details(landed.where(F.col("snapshot") <= batch_id)),
                      as_details(landed.where(F.col("snapshot") == batch_id)), batch_id)

    w = (service_log_stream.writeStream.foreachBatch(apply)
         .option("checkpointLocation", os.path.join(root, "checkpoint")))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()
