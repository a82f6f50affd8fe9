"""Files that are overwritten after loading (made-up lines)."""

import os
import time

from feedlens.sources.files import numbered_folders, read_raw_table
from feedlens.streaming.changed_files import ingest_changes, load_changed_files


def _write(folder, name, text, second):
    os.makedirs(folder / "logs", exist_ok=True)
    (folder / "logs" / name).write_text(text)
    os.utime(folder / "logs" / name, (second, second))


def test_each_version_loads_once(spark, tmp_path):
    args = spark, str(tmp_path / "logs"), str(tmp_path / "raw"), str(tmp_path / "ledger")
    load = lambda: sorted((r.source_file, r.data, r.reload) for r in load_changed_files(*args).collect())
    _write(tmp_path, "a.log", "1\n2", 1000)
    _write(tmp_path, "b.log", "1", 2000)
    _write(tmp_path, "blank.log", "\n \n", 2000)
    assert load() == [("logs/a.log", "1", False), ("logs/a.log", "2", False), ("logs/b.log", "1", False)]
    assert load() == [] and numbered_folders(spark, args[2], "load") == [0]
    # An old file that turns up late, and a file written again with a line more.
    _write(tmp_path, "c.log", "late", 10)
    _write(tmp_path, "a.log", "1\n2\n3", 3000)
    assert load() == [("logs/a.log", "1", True), ("logs/a.log", "2", True), ("logs/a.log", "3", True), ("logs/c.log", "late", False)]
    # Without the newest ledger, as after a crash, the raw table tells what has been loaded.
    os.rename(tmp_path / "ledger" / "snapshot=1", tmp_path / "ledger" / "_lost")
    assert load() == [] and read_raw_table(spark, args[2]).count() == 7


def test_running_ingest_takes_changes(spark, tmp_path):
    _write(tmp_path, "a.log", "1", 1000)
    table = str(tmp_path / "raw")
    query = ingest_changes(spark, str(tmp_path / "logs"), table, str(tmp_path / "ledger"), str(tmp_path / "cp"), "1 second")

    def wait_for(n):
        end = time.time() + 60
        while time.time() < end and (not os.path.exists(table) or read_raw_table(spark, table).count() < n):
            time.sleep(0.5)

    try:
        wait_for(1)
        _write(tmp_path, "a.log", "1\n2", 2000)
        wait_for(3)
    finally:
        query.stop()
    assert sorted(r.data for r in read_raw_table(spark, table).collect()) == ["1", "1", "2"]
