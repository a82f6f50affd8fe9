"""Tables replaced in parts, and the stored reports that build on them."""

import os

import pytest
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.plans import report_counts as rc
from feedlens.plans.details import log_details
from feedlens.plans.feedback import feedback_with_lsql
from feedlens.plans.refresh import refresh_table, stored_feedback
from feedlens.sources.parted import PartedTable
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _folders(path):
    return {f"{v}/{p}" for v in os.listdir(f"{path}/data") for p in os.listdir(f"{path}/data/{v}") if p.startswith("_part")}


def test_only_changed_parts_are_written(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path), "k bigint, v string", ["k"], parts=8)
    assert table.read().count() == 0
    rows = spark.range(100).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("a").alias("v"))
    assert table.replace(rows, None, 0) and not table.replace(rows, None, 0)
    first = _folders(tmp_path)
    parts = table.parts_of(rows.where("k IS NULL OR k = 7"))
    for version in (1, 2, 3):
        changed = table.read(parts, before=version).where("k IS NULL OR k <> 7").withColumn("v", F.lit(str(version)))
        assert table.replace(changed, parts, version)
        assert not table.replace(rows, None, version)
    got = {r.k: r.v for r in table.read().collect()}
    assert len(got) == 99 and got[None] == "3" and 7 not in got and set(got.values()) == {"a", "3"}
    # Replaced folders go after two versions; the others stay as first written.
    assert len(first - _folders(tmp_path)) == len(parts) and len(_folders(tmp_path)) == 8 + 2 * len(parts)
    again = PartedTable(spark, str(tmp_path), "k bigint, v string", ["k"], parts=8)
    assert rows_of_spark(again.read()) == rows_of_spark(table.read())
    everything = table.parts_of(rows)
    assert table.replace(rows.where("false"), everything, 4) and table.read().count() == 0


@pytest.mark.parametrize("steps", [1, 3])
def test_reports_equal_a_recount(spark, tmp_path, steps):
    d = data_dir("odd")
    old = log_details(jobs._raw(spark, d)).checkpoint()
    new = log_details(jobs._new_raw_rows(spark, d)).checkpoint()
    feedback = stored_feedback(spark, str(tmp_path / "feedback"), parts=16)
    reports = PartedTable(spark, str(tmp_path / "reports"), rc.SCHEMA, rc.KEY, parts=4)
    landed = old
    for version in range(steps):
        more = new.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == version)
        if version == 0:
            # All lines so far are new to the empty tables.
            rc.refresh_reports(reports, feedback, old, old, 0)
        landed = landed.unionByName(more)
        if version == 1:
            # A run that stopped between the two tables is finished by the next.
            refresh_table(feedback, landed, more, version + 1)
        rc.refresh_reports(reports, feedback, landed, more, version + 1)
    want = feedback_with_lsql(old.unionByName(new), with_ecid=True)
    assert rows_of_spark(feedback.read()) == rows_of_spark(want)
    assert rows_of_spark(reports.read()) == rows_of_spark(rc.report_counts(want))
    if steps == 1:
        assert rows_of_spark(jobs.refresh_reports(spark, d)) == rows_of_spark(rc.report_counts(want))


def test_counts_by_item(spark):
    rows = [("positive", "2024-01-01 00:00:00", "m", "h", -0.5), ("negative", "2024-01-01 23:59:59", None, None, 60.0),
            ("unknown", None, "m", "h", None)]
    df = spark.createDataFrame(rows, "feedback_category string, t string, datamodel_name string, lsql_hash string, elapsed_time double")
    got = {(r[0], r[1]): tuple(r[2:]) for r in rc.report_counts(df.withColumn("feedback_time", F.to_timestamp("t"))).collect()}
    assert got == {("day", "2024-01-01"): (1, 1, 0), ("day", None): (0, 0, 1), ("model", "m"): (1, 0, 1), ("model", None): (0, 1, 0),
                   ("pattern", "h"): (1, 0, 1), ("pattern", None): (0, 1, 0), ("elapsed", "-60"): (1, 0, 0),
                   ("elapsed", "60"): (0, 1, 0), ("elapsed", None): (0, 0, 1)}
