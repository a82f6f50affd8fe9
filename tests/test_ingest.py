"""Ingest scenario on small files written by the test (made-up lines)."""

import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens.plans.details import log_details
from feedlens.plans.feedback import feedback_analysis, feedback_with_lsql
from feedlens.plans.raw_audit import accept_whole_files, ingest_progress
from feedlens.sources import export, files
from feedlens.streaming import ingest
from tests.helpers import base_exchange, doc


def _write(path, lines, gz=False, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    body = "\n".join(lines).encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(body) if gz else body)
    if mtime is not None:
        ts = mtime.timestamp()
        os.utime(path, (ts, ts))


def test_checkpointed_ingest_scenario(spark):
    root = tempfile.mkdtemp(prefix="ingest-test-")
    prefix = os.path.join(root, "diag-logs") + "/"
    os.makedirs(prefix)
    table, ck = os.path.join(root, "raw"), os.path.join(root, "ck")
    request, sql, vote = [doc(**l) for l in base_exchange()]

    def run():
        ingest.ingest_once(spark, prefix, table, ck)
        fs, p = files._fs(spark, table)
        if not fs.exists(p):
            return None
        return files.read_raw_table(spark, table)

    assert run() is None
    _write(prefix + "a.log", [request, "", vote])
    raw = run()
    assert raw.count() == 2
    assert feedback_with_lsql(log_details(raw)).first().lsql is None
    assert run().count() == 2
    _write(prefix + "sub/b.log.gz", [sql], gz=True)
    raw = run()
    assert raw.count() == 3
    assert feedback_with_lsql(log_details(raw)).first().lsql == "SELECT revenue FROM sales"
    _write(prefix + "c.log", [request, vote])
    raw = run()
    assert raw.count() == 5
    assert feedback_analysis(log_details(raw)).count() == 4
    assert feedback_with_lsql(log_details(raw)).count() == 1
    _write(prefix + "old.log", [request], mtime=dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    raw = run()
    assert raw.count() == 6
    assert raw.select("doc_id").distinct().count() == 6
    assert set(r.source_file for r in raw.select("source_file").distinct().collect()) == {
        "diag-logs/a.log", "diag-logs/sub/b.log.gz", "diag-logs/c.log", "diag-logs/old.log"}


def test_cursor_run_and_files_since_boundary(spark):
    root = tempfile.mkdtemp(prefix="cursor-test-")
    prefix = os.path.join(root, "diag-logs") + "/"
    cut = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    _write(prefix + "at.log", [doc(message="at")], mtime=cut)
    _write(prefix + "after.log", [doc(message="after"), "  \r"], mtime=cut + dt.timedelta(seconds=1))
    listing = files.list_log_files(spark, prefix)
    assert {r.object_name for r in files.files_created_after(listing, cut).collect()} == {
        "diag-logs/after.log"}
    table, cursor = os.path.join(root, "raw"), os.path.join(root, "cursor")
    rows = files.ingest_new_files(spark, prefix, table, cursor, since=cut)
    assert [r.source_file for r in rows.collect()] == ["diag-logs/after.log"]
    again = files.ingest_new_files(spark, prefix, table, cursor)
    assert again.count() == 0
    progress = ingest_progress(files.read_raw_table(spark, table)).first()
    assert progress.files_loaded == 1


def test_files_with_bad_lines_are_refused_whole(spark):
    # Made-up lines, some broken on purpose.
    time = dt.datetime(2024, 1, 1)
    good, untimed, odd_time = doc(time="2024-01-01T10:00:00Z"), doc(message="m"), doc(time="yesterday")
    by_file = {"good": [good, untimed, doc(time="")], "time": [good, odd_time, '{"broken": '],
               "json": ["[1]", odd_time], "empty": []}
    lines = spark.createDataFrame([(text, name, time, i + 1) for name, texts in by_file.items()
                                   for i, text in enumerate(texts)],
                                  "data string, source_file string, file_time timestamp, line_no int")
    listing = spark.createDataFrame([(name,) for name in by_file], "object_name string")
    report, kept = accept_whole_files(listing, lines)
    assert {tuple(r) for r in report.collect()} == {
        ("good", True, 3, None, None), ("time", False, 0, 2, "bad_time"),
        ("json", False, 0, 1, "invalid_json"), ("empty", True, 0, None, None)}
    assert sorted((r.source_file, r.line_no, r.data) for r in kept.collect()) == [
        ("good", i + 1, text) for i, text in enumerate(by_file["good"])]


def test_empty_raw_progress_is_epoch(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source_file string, file_time timestamp")
    row = ingest_progress(empty).select(F.unix_micros("last_processed_time"), "files_loaded").first()
    assert tuple(row) == (0, 0)


def test_export_round_trip(spark):
    root = tempfile.mkdtemp(prefix="export-test-")
    prefix = os.path.join(root, "diag-logs") + "/"
    t0 = dt.datetime(2027, 1, 1, 11, 0, 0, tzinfo=dt.timezone.utc)
    # Made-up service-log entries: two in one minute, one repeat, one later.
    rows = [("l1", "2027-01-01T11:00:01.000Z", ("t", None), ("c", "msg é 😀", "e1", None), t0),
            ("l2", "2027-01-01T11:00:02.000Z", None, ("c", "m2", "e2", None), t0 + dt.timedelta(seconds=30)),
            ("l2", "2027-01-01T11:00:02.000Z", None, ("c", "m2", "e2", None), t0 + dt.timedelta(seconds=30)),
            ("l3", "2027-01-01T11:01:02.000Z", None, ("c", "m3", None, None), t0 + dt.timedelta(seconds=75))]
    schema = ("log_id string, time string, oracle struct<tenantid:string, compartmentid:string>, "
              "data struct<category:string, message:string, ecid:string, "
              "additionalDetails:struct<feedback:string>>, received_at timestamp")
    export.export_logs(spark.createDataFrame(rows, schema), prefix, batch_bytes=10_000)
    out = export.read_exported(spark, prefix).collect()
    assert len(out) == 4
    by_file = {}
    for r in out:
        by_file.setdefault(r.file_name, []).append(r.data)
    assert sum('"l2"' in r.data for r in out) == 2
    assert all('"l3"' not in x for v in by_file.values() if any('"l1"' in y for y in v) for x in v)
    assert any("msg é 😀" in r.data and '"compartmentid"' not in r.data for r in out)


def test_repeated_export_batch_adds_nothing(spark, tmp_path):
    from feedlens.sources.files import publish_once
    target, written = str(tmp_path / "out"), spark.range(5)

    def stopped(folder):
        written.write.parquet(folder)
        raise OSError("stopped")

    with pytest.raises(OSError):
        publish_once(spark, target, "batch=0", stopped)
    assert publish_once(spark, target, "batch=0", written.write.parquet)
    assert not publish_once(spark, target, "batch=0", written.write.parquet)
    assert spark.read.option("recursiveFileLookup", "true").parquet(target).count() == 5


def test_content_decides_on_compression(spark, tmp_path):
    folder = tmp_path / "logs" / "d"
    folder.mkdir(parents=True)
    text = '{"a": 1}\r\n\n  \nnot json é\n{"a": 1}'
    (folder / "plain.gz").write_text(text, newline="")
    (folder / "packed.log").write_bytes(gzip.compress(text.encode()))
    (folder / "bad.log").write_bytes(b"\xff\n")
    (folder / "empty.log").write_bytes(b"")
    got = sorted((r.source_file, r.data) for r in files.read_logs_by_content(spark, str(tmp_path / "logs")).collect())
    kept = ['not json é', '{"a": 1}', '{"a": 1}\r']
    assert got == [("logs/d/bad.log", "�"), *[(f"logs/d/{n}", line) for n in ("packed.log", "plain.gz") for line in kept]]


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    folders = 5 * spark.sparkContext.defaultParallelism
    for i in range(folders):
        _write(str(tmp_path / "logs" / str(i) / "a.log"), ["line"])
    spark.sparkContext.setJobGroup("listing", "listing")
    listed = files.list_log_files(spark, str(tmp_path / "logs"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(stage).numTasks for job in status.getJobIdsForGroup("listing")
             for stage in status.getJobInfo(job).stageIds]
    assert tasks and max(tasks) < folders
    assert listed.count() == folders


def test_scattered_arrivals_share_a_file(spark, tmp_path):
    # Made-up service-log entries of three minutes, each spread over all tasks.
    rows = (spark.range(240).repartition(8)
            .selectExpr("cast(id as string) AS log_id", "'2027-01-01T11:00:01Z' AS time", "named_struct('tenantid', 't') AS oracle",
                        "named_struct('message', 'm') AS data", "timestamp_seconds(1798800000 + 60 * (id % 3)) AS received_at"))
    export.export_logs(rows, str(tmp_path / "wide"))
    wide = export.read_exported(spark, str(tmp_path / "wide"))
    assert wide.select("file_name").distinct().count() == 3 and wide.distinct().count() == 240
    # Files of one row each: every window is busy and shared out.
    export.export_logs(rows, str(tmp_path / "busy"), batch_bytes=1)
    busy = export.read_exported(spark, str(tmp_path / "busy"))
    assert busy.select("file_name").distinct().count() == 240 == busy.select("data").distinct().count()


def test_exported_windows_of_a_day_share_a_folder(spark, tmp_path):
    # Made-up entries, one a minute over two days.
    rows = (spark.range(2880).select(F.col("id").cast("string").alias("log_id"), F.lit(None).cast("string").alias("time"),
                                     F.lit(None).cast("string").alias("oracle"), F.lit("x").alias("data"),
                                     F.timestamp_seconds(F.col("id") * 60).alias("received_at")))
    export.export_logs(rows, str(tmp_path / "logs"))
    files = [file for file in (tmp_path / "logs").rglob("*") if file.is_file()]
    assert len(files) == 2880 and len({file.parent for file in files}) == 2


def test_repeated_task_exports_the_same_files(tmp_path):
    rows = [(None, 0, "a"), (60, 0, "b\r"), (60, 0, "\u00e9"), (60, 0, "f"), (60, 1, "g"), (86400, 0, "h")]
    for _ in range(2):
        assert export.write_windows(iter(rows), str(tmp_path), "run", 2) == 5
    written = [file.read_bytes() for file in tmp_path.rglob("*.log")]
    assert sorted(written) == sorted([b"a\n", b"b\r\n\xc3\xa9\n", b"f\n", b"g\n", b"h\n"])
