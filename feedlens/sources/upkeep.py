"""Upkeep of the raw table: few files instead of many loads, old rows archived.

A run writes the rows that are not archived yet into new files, kept ones
together and old ones by day, and then publishes a list of what to read in one
step.  Loads that land meanwhile are not on the list and are read as they are.
So a reader sees every row once at any moment.  The merged loads stay on disk,
where readers of the plain folder still find them, until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.feedback import utc_day
from feedlens.plans.details import log_details, retention_start
from feedlens.sources.files import (RAW_COLUMNS, _fs, numbered_folders, read_latest_snapshot, read_raw_table,
                                    write_snapshot)

_TIDY = "_tidy"
_ROW = "doc_id bigint, data string, source_file string, file_time timestamp, ingested_at timestamp, archive_day date"
_LISTED = "folder string, archived boolean, upto bigint"


def _listed(spark: SparkSession, table_path: str) -> list:
    """What the newest run has left: folder, archived, and the last load it covers."""
    tidy = f"{table_path}/{_TIDY}"
    return read_latest_snapshot(spark, tidy).collect() if numbered_folders(spark, tidy, "snapshot") else []


def _folders(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.read.schema(_ROW).parquet(*names) if names else spark.createDataFrame([], _ROW)


def _loose(spark: SparkSession, table_path: str, listed: list) -> DataFrame:
    """Rows of loads that no run has covered yet."""
    upto = max((r["upto"] for r in listed), default=-1)
    return read_raw_table(spark, table_path).where(F.col("load") > upto)


def read_maintained(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of the raw table with their place, 'raw' or 'archive', and the
    UTC day (archive_day) under which archived ones are stored."""
    table_path = table_path.rstrip("/")
    listed = _listed(spark, table_path)
    loose = _loose(spark, table_path, listed).select(*RAW_COLUMNS, F.lit(None).cast("date").alias("archive_day"))
    rows = _folders(spark, [r["folder"] for r in listed]).unionByName(loose)
    place = F.when(F.col("archive_day").isNull(), "raw").otherwise("archive")
    return rows.select(*RAW_COLUMNS, place.alias("place"), "archive_day")


def maintain_raw_table(spark: SparkSession, table_path: str, as_of, days: int = 30) -> bool:
    """Merges the loads of a raw table and archives rows whose log time is
    ``days`` (1 to 180) or more before ``as_of``; False if nothing was to do.

    The log time is the event time, or the file's where a document has none.
    Results stored from archived rows stay as they are.  One run at a time.
    """
    table_path = table_path.rstrip("/")
    start = retention_start(as_of, days)
    listed, loads = _listed(spark, table_path), numbered_folders(spark, table_path, "load")
    kept = [r["folder"] for r in listed if not r["archived"]]
    current = _folders(spark, kept).select(*RAW_COLUMNS).unionByName(_loose(spark, table_path, listed).select(*RAW_COLUMNS))
    timed = log_details(current, keep=[c for c in RAW_COLUMNS if c != "doc_id"])
    logged = F.coalesce("event_time", "file_time")
    old = logged <= start
    upto = max(loads, default=-1)
    if upto <= max((r["upto"] for r in listed), default=-1) and timed.where(old).isEmpty():
        return False
    folder = f"{table_path}/{_TIDY}/data/{uuid.uuid4().hex}"
    rows = timed.select(*RAW_COLUMNS, F.when(old, utc_day(logged)).alias("archive_day")).withColumn("_day", F.col("archive_day"))
    # Adaptive execution makes files of even size: large days are split, small loads merged.
    rows.hint("rebalance", "_day").write.partitionBy("_day").parquet(folder)
    fs, path = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    new = [(f"{folder}/{n}", "HIVE_DEFAULT" not in n, upto) for n in names if n.startswith("_day=")]
    old_days = [(r["folder"], True, upto) for r in listed if r["archived"]]
    version = max(numbered_folders(spark, f"{table_path}/{_TIDY}", "snapshot"), default=-1) + 1
    return write_snapshot(spark.createDataFrame(old_days + new, _LISTED).coalesce(1), f"{table_path}/{_TIDY}", version)
