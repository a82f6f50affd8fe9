"""Document validation, grouping of similar questions, learned models."""

import itertools
import re

from pyspark.sql import functions as F

import json

from feedlens import jobs
from feedlens.plans.raw_audit import quarantine_bad_documents
from feedlens.plans.similar_utterances import negative_utterance_groups
from feedlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_parsing import _python_reference


def test_quarantine_matches_python_validation(spark):
    raw = read_table(spark, data_dir("odd"), "raw_logs")
    got = {r.doc_id: r.reason for r in quarantine_bad_documents(raw).collect()}
    pattern = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z$")
    import datetime as dt
    import json
    for r in raw.select("doc_id", "data").collect():
        parsed = _python_reference(r.data)
        if parsed is None:
            assert got.get(r.doc_id) == "invalid_json", r.doc_id
            continue
        t = json.loads(r.data).get("time")
        ok = isinstance(t, str) and bool(pattern.match(t))
        if ok:
            try:
                dt.datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S")
            except ValueError:
                ok = False
        assert got.get(r.doc_id) == (None if ok else "bad_time"), r.doc_id


def test_similar_question_groups_brute_force(spark):
    # Made-up disliked questions with near-duplicates.
    questions = ["Revenue by region last year", "revenue  by region last YEAR", "revenue by region last year!",
                 "top customers by revenue", "top customers by revenue today", "churn rate",
                 "a b c d e", "a b c d f", "a b c d e f g h i j", "   "]
    rows = [(q, "negative") for q in questions] + [("churn rate", "positive")]
    fb = spark.createDataFrame(rows, "utterance string, feedback_category string")
    got = {r.utterance_norm: (r.group_id, r.group_size, r.n) for r in negative_utterance_groups(fb).collect()}
    norm = lambda s: re.sub(r"\s+", " ", s.strip()).lower()
    nodes = sorted({norm(q) for q in questions if norm(q)})
    toks = {n: set(re.findall(r"[^\W_]+", n)) for n in nodes}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in itertools.combinations(nodes, 2):
        union = toks[a] | toks[b]
        if union and len(toks[a] & toks[b]) >= 0.8 * len(union):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    assert set(got) == set(nodes)
    for n in nodes:
        members = [m for m in nodes if find(m) == find(n)]
        assert got[n][0] == min(members) and got[n][1] == len(members)
    assert got["revenue by region last year"][2] == 2


def test_reason_code_model_beats_majority(spark, tmp_path):
    from feedlens.plans.prediction import reason_code_model
    votes = jobs._negative_votes_for_training(jobs._details(spark, data_dir("sf0.1")))
    _, metrics = reason_code_model(votes, str(tmp_path / "model"))
    assert metrics["holdout_rows"] > 0
    assert metrics["accuracy"] > metrics["baseline_accuracy"]
    from feedlens.plans.prediction import read_metrics
    assert read_metrics(spark, str(tmp_path / "model")) == metrics


def test_upsert_keeps_one_row_per_entry(spark):
    d = data_dir("odd")
    got = {r.entry_id: (r.data, r.copies) for r in jobs.upsert_raw_by_entry_id(spark, d).collect()}
    raw = read_table(spark, d, "raw_logs").orderBy("doc_id").select("data").collect()
    pending = (read_table(spark, d, "pending_lines").where(~F.col("line").rlike(r"^\s*$"))
               .orderBy("object_name", "line_no").select("line").collect())
    want = {}
    for (text,) in raw + pending:
        entry = json.loads(text).get("id") if _python_reference(text) is not None else None
        if isinstance(entry, str) and entry:
            first, copies = want.get(entry, (text, 0))
            want[entry] = (first, copies + 1)
    assert got == want


def test_file_load_audit_brute_force(spark):
    d = data_dir("odd")
    got = {r.source_file: r for r in jobs.file_load_audit(spark, d).collect()}
    raw = read_table(spark, d, "raw_logs").collect()
    by_file = {}
    for r in raw:
        by_file.setdefault(r.source_file, []).append(r)
    assert set(got) == set(by_file)
    for f, rows in by_file.items():
        g = got[f]
        assert g.rows == len(rows)
        assert g.distinct_docs == len({r.data for r in rows})
        assert g.invalid_json == sum(_python_reference(r.data) is None for r in rows)


def test_risk_model_learns_what_is_disliked(spark, tmp_path):
    from feedlens.plans.prediction import negative_vote_model, read_metrics, score_negative_risk
    # Made-up votes: answers on "margin" are mostly disliked.
    rows = [(f"{'margin' if i % 2 else 'revenue'} of region {i % 97}", "sales", f"SELECT {i}",
             "negative" if (i % 2 == 1) != (i % 10 == 0) else "positive") for i in range(1500)]
    votes = spark.createDataFrame(rows, "utterance string, datamodel_name string, lsql string, feedback_category string")
    model, metrics = negative_vote_model(votes, str(tmp_path / "risk"))
    assert metrics["holdout_auc"] > 0.8
    assert read_metrics(spark, str(tmp_path / "risk")) == metrics
    answers = spark.createDataFrame([(1, "margin", None, None), (2, "revenue", "sales", "SELECT 1")],
                                    "id int, utterance string, datamodel_name string, lsql string")
    risk = {r.id: r.p_negative for r in score_negative_risk(answers, model).collect()}
    assert 0 <= risk[2] < 0.5 < risk[1] <= 1
