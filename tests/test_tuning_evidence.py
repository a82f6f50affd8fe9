"""Release evidence and rephrasings against plain Python over the same rows."""

import datetime as dt
import re

import pytest

from feedlens import jobs
from feedlens.sources.tables import cursor_time
from feedlens.plans import tuning_evidence as evidence
from tests.compare import _norm, rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def feedback(spark):
    return jobs._feedback(spark, data_dir("sf0.01"), with_ecid=True).checkpoint()


def _asked(feedback):
    for r in feedback.collect():
        if r.feedback_time and r.datamodel_name is not None and r.utterance is not None:
            text = re.sub(r"\s+", " ", r.utterance).strip().lower()
            if text:
                yield r, text


def test_release_check_equals_plain_counts(spark, feedback):
    release = cursor_time(spark, data_dir("sf0.01")) - dt.timedelta(days=14)
    sides = {}
    for r, text in _asked(feedback):
        late = r.feedback_time.replace(tzinfo=dt.timezone.utc) >= release
        sides.setdefault((r.datamodel_name, text), ([], []))[late].append(r)
    want = []
    for key, (a, b) in sides.items():
        if a and b:
            count = lambda rows, kind: sum(r.feedback_category == kind for r in rows)
            share = lambda rows: count(rows, "positive") / n if (n := count(rows, "positive") + count(rows, "negative")) else None
            x, y = share(a), share(b)
            outcome = "unknown" if x is None or y is None else "better" if y > x else "worse" if y < x else "same"
            want.append((*key, len(a), len(b), x, y, outcome, bool({r.lsql_hash for r in b} - {r.lsql_hash for r in a} - {None})))
    got = evidence.release_check(feedback, release)
    assert sorted(rows_of_spark(got), key=str) == sorted((tuple(map(_norm, w)) for w in want), key=str) and want


def test_rephrasings(spark):
    # Made-up questions.
    at = lambda hour: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
    rows = [("1", "u", "m", "Sales by area", at(0), "negative", "s1"), ("2", "u", "m", "sales by  REGION", at(2), "positive", "s3"),
            ("3", "u", "m", "sales by region", at(2), "positive", "s2"), ("4", "u", "m", "sales", at(3), "positive", None),
            (None, "u", "m", "sales by region", at(1), "negative", None), ("6", "u", "m", "costs", at(0), "negative", "x"),
            ("7", "v", "m", "sales by town", at(0), "negative", "x"), ("8", "u", "n", "sales of town", at(1), "positive", "x"),
            ("9", "u", "m", "total costs", at(25), "positive", "x"), ("10", "u", "m", "sales now", at(2), "negative", "x"),
            ("11", None, "m", "sales", at(0), "negative", "x"), ("12", "u", "m", "", at(0), "negative", "x")]
    df = spark.createDataFrame(rows, "feedback_ecid string, user_id string, datamodel_name string, utterance string, "
                                     "feedback_time timestamp, feedback_category string, lsql string")
    got = sorted(tuple(r) for r in evidence.successful_rephrasings(df).collect())
    assert [(g[3], g[6], g[7], g[8], g[9]) for g in got] == [
        ("sales by area", "sales by region", "s2", ["area"], ["region"]),
        ("sales by region", "sales", None, ["by", "region"], []), ("sales now", "sales", None, ["now"], [])]
