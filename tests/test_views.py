"""The lasting SQL views against the DataFrame plans of the same names."""

import pytest

from feedlens import jobs
from feedlens.plans import feedback as fb
from feedlens.plans.details import log_details
from feedlens.plans.views import create_feedback_views
from feedlens.sources.files import RAW_COLUMNS, write_load
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_views_show_new_loads_without_a_refresh(spark, tmp_path, tables):
    raw = jobs._raw(spark, data_dir(tables)).select(*RAW_COLUMNS)
    early, late = raw.where("doc_id % 3 > 0"), raw.where("doc_id % 3 = 0 OR doc_id IS NULL")
    root = str(tmp_path / "raw`table")
    write_load(early, root, 0)
    names = create_feedback_views(spark, root)
    reader = spark.newSession()
    for landed in (early, raw):
        details = log_details(landed)
        want = [details, fb.feedback_analysis(details), fb.feedback_with_lsql(details)]
        for name, df in zip(names, want):
            view = reader.table(name)
            assert view.schema == df.schema or view.dtypes == df.dtypes
            assert rows_of_spark(view) == rows_of_spark(df), name
        write_load(late, root, 1)
    assert create_feedback_views(spark, root) == names


def test_other_session_reads_landed_lines(spark):
    got = jobs.feedback_views(spark, data_dir("sf0.001"))
    raw = jobs._raw(spark, data_dir("sf0.001"))
    both = raw.drop("ingested_at").unionByName(jobs._new_raw_rows(spark, data_dir("sf0.001")))
    assert rows_of_spark(got) == rows_of_spark(fb.feedback_with_lsql(log_details(both)))
