"""Physical-plan properties of the main queries."""

from feedlens import jobs
from tests.conftest import data_dir

RISKY = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark):
    for job in (jobs.feedback_with_lsql, jobs.feedback_analysis, jobs.ingest_health_check,
                jobs.latest_sql_per_vote, jobs.next_event):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert not [k for k in RISKY if k in plan], job.__name__


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.daily_activity_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<data:string>" in plan


def test_each_branch_parses_once(spark):
    plan = _plan(jobs.sql_lines(spark, data_dir("sf0.001")))
    assert plan.count("parseJson") == 1
