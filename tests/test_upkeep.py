"""Upkeep of a raw table made of many small loads, and the retention window."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.plans.details import log_details
from feedlens.sources import upkeep
from feedlens.sources.files import RAW_COLUMNS, write_load
from feedlens.sources.tables import cursor_time
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _expected(raw, as_of, days):
    logged = F.coalesce("event_time", "file_time")
    rows = log_details(raw, keep=[c for c in RAW_COLUMNS if c != "doc_id"])
    old = F.coalesce(logged <= F.lit(as_of - dt.timedelta(days=days)), F.lit(False))
    return rows.select(*RAW_COLUMNS, F.when(old, "archive").otherwise("raw"), F.when(old, F.to_date(logged)))


def test_rows_are_seen_once_through_every_run(spark, tmp_path):
    raw, as_of, table = jobs._raw(spark, data_dir("odd")).checkpoint(), cursor_time(spark, data_dir("odd")), str(tmp_path / "raw")
    third = F.pmod(F.xxhash64("source_file"), F.lit(3))
    write_load(raw.where(third == 0), table, 0)
    write_load(raw.where(third == 1), table, 1)
    assert upkeep.read_maintained(spark, table).where("place = 'archive'").isEmpty()
    assert upkeep.maintain_raw_table(spark, table, as_of)
    assert rows_of_spark(upkeep.read_maintained(spark, table)) == rows_of_spark(_expected(raw.where(third < 2), as_of, 30))
    write_load(raw.where(third == 2), table, 2)
    assert rows_of_spark(upkeep.read_maintained(spark, table).select(*RAW_COLUMNS)) == rows_of_spark(raw.select(*RAW_COLUMNS))
    for days in (30, 14):
        assert upkeep.maintain_raw_table(spark, table, as_of, days) and not upkeep.maintain_raw_table(spark, table, as_of, days)
        got = upkeep.read_maintained(spark, table)
        assert rows_of_spark(got) == rows_of_spark(_expected(raw, as_of, days))
    kept = got.where("place = 'raw'").select(F.input_file_name()).distinct().count()
    assert kept <= 3


def test_retention_window(spark):
    d = data_dir("odd")
    as_of = cursor_time(spark, d)
    got = jobs.retain(spark, d, 7)
    assert rows_of_spark(got) == rows_of_spark(jobs.log_details(spark, d).where(F.col("event_time") > F.lit(as_of - dt.timedelta(days=7))))
    for days in (0, 181, 1.5):
        with pytest.raises(ValueError):
            jobs.retain(spark, d, days)
