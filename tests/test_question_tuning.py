"""Tuning hints against plain-Python versions."""

import datetime as dt
import re
from collections import Counter

from feedlens import jobs
from feedlens.plans.question_tuning import closest_liked_answer, synonym_candidates
from tests.conftest import data_dir

COLUMNS = ("utterance string, datamodel_name string, feedback_category string, "
           "feedback_time timestamp, lsql string")


def _norm(text):
    return re.sub(r"\s+", " ", text).strip(" ").lower()


def _words(text):
    return set(re.findall(r"[^\W_]+", text))


def _made_up(spark):
    """Questions invented for the test."""
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [("Sales by region", "m", "negative", at(1), None),
            ("sales  by REGION", "m", "negative", None, 'SELECT "S"."R"."Name"'),
            ("sales by region", "m", "positive", None, 'SELECT "S"."R"."Old"'),
            ("sales by region", "m", "positive", at(2), 'SELECT "S"."R"."Name", "S"."R"."Name"'),
            ("sales by region", "m", "positive", at(2), 'SELECT "S"."R"."Area"'),
            ("revenue of all shops by month", "m", "negative", at(3), 'SELECT "S"."T"."Month" "x"."y"'),
            ("by", "m", "positive", at(3), "SELECT 1"),
            ("by", "m", "positive", at(3), None),
            ("profit", "m", "negative", at(3), 'SELECT "S"."R"."Name"'),
            ("???", "m", "negative", at(3), "SELECT 2"), ("???", "m", "positive", at(3), "SELECT 2"),
            ("profit", "other", "positive", at(3), "SELECT 3"),
            (" ", "m", "negative", at(3), 'SELECT "S"."R"."Name"'), (None, "m", "negative", at(3), "SELECT 4"),
            ("profit", None, "negative", at(3), "SELECT 5")]
    return spark.createDataFrame(rows, COLUMNS)


def _tables(spark):
    yield _made_up(spark)
    yield jobs.feedback_with_lsql(spark, data_dir("sf0.001"))


def test_synonym_candidates(spark):
    for feedback in _tables(spark):
        rows = [r for r in feedback.collect() if r.utterance is not None and r.lsql is not None]
        pairs, words, references = Counter(), Counter(), Counter()
        for r in rows:
            own = _words(_norm(r.utterance))
            used = set(re.findall(r'"[^"]+"\."[^"]+"\."[^"]+"', r.lsql))
            words.update(own)
            references.update(used)
            for w in own:
                for c in used:
                    pairs[w, c, "all"] += 1
                    pairs[w, c, r.feedback_category] += 1
        want = {(w, c): (n, pairs[w, c, "positive"], pairs[w, c, "negative"], n * len(rows) / (words[w] * references[c]))
                for (w, c, kind), n in pairs.items() if kind == "all"}
        got = synonym_candidates(feedback).collect()
        assert want and {(r.word, r.column_ref): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_closest_liked_answer(spark):
    for feedback in _tables(spark):
        disliked, liked = Counter(), {}
        for r in feedback.collect():
            if r.utterance is None or r.datamodel_name is None or not _norm(r.utterance):
                continue
            key = r.datamodel_name, _norm(r.utterance)
            if r.feedback_category == "negative":
                disliked[key] += 1
            elif r.feedback_category == "positive" and r.lsql is not None:
                age = -r.feedback_time.timestamp() if r.feedback_time else float("inf")
                liked[key] = min(liked.get(key, (float("inf"), "\U0010ffff")), (age, r.lsql))
        want = {}
        for (model, text), n in disliked.items():
            own = _words(text)
            near = [(-len(own & _words(t)) / len(own | _words(t)), t.encode(), t) for m, t in liked
                    if m == model and own & _words(t)]
            best = min(near) if near else None
            want[model, text] = (n, best[2], -best[0], liked[model, best[2]][1]) if best else (n, None, None, None)
        got = closest_liked_answer(feedback).collect()
        assert want and {(r[0], r[1]): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_no_feedback(spark):
    nothing = _made_up(spark).where("false")
    assert synonym_candidates(nothing).isEmpty() and closest_liked_answer(nothing).isEmpty()
