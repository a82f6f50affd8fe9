"""Exchange reports against plain-Python versions over the odd tables."""

import datetime as dt
from collections import defaultdict

from feedlens import jobs
from feedlens.plans import details as det
from feedlens.sources.tables import cursor_time, read_table
from tests.conftest import data_dir


def _rows(spark, folder, distinct=True):
    """Detail rows with kind, sentiment and SQL mark; optionally one per text."""
    d = data_dir(folder)
    texts = {r.doc_id: r.data for r in read_table(spark, d, "raw_logs").select("doc_id", "data").collect()}
    mood = {r.doc_id: r.feedback_category for r in jobs.sentiment_of_votes(spark, d).collect()}
    out, seen = [], set()
    for r in det.with_kind(jobs.log_details(spark, d)).collect():
        if not distinct or texts[r.doc_id] not in seen:
            seen.add(texts[r.doc_id])
            sql = r.message is not None and "SQL Request" in r.message and "SELECT" in r.message
            out.append((r, mood.get(r.doc_id), sql))
    return out


def test_exchange_summary(spark):
    for folder in ("odd", "sf0.001"):
        want = {}
        rows = _rows(spark, folder)
        by_ecid, by_parent = defaultdict(list), defaultdict(list)
        for r, mood, sql in rows:
            if r.ecid is not None:
                by_ecid[r.ecid[:36]].append((r, sql))
            if r.parent_ecid is not None and mood:
                by_parent[r.parent_ecid[:36]].append(mood)
        least = lambda values: min((v for v in values if v is not None), default=None)
        for key, members in by_ecid.items():
            asked = [r for r, _ in members if r.kind == "request"]
            if asked:
                lines = [r for r, sql in members if sql]
                start, first = least(r.event_time for r in asked), least(r.event_time for r in lines)
                wait = round((first - start).total_seconds(), 3) if start and first else None
                votes = [by_parent[key].count(m) for m in ("positive", "negative", "unknown")]
                want[key] = (start, least(r.user_id for r in asked), least(r.datamodel_name for r in asked),
                             len(lines), wait, *votes)
        got = {r[0]: tuple(r)[1:] for r in jobs.exchange_summary(spark, data_dir(folder)).collect()}
        assert want and got == want


def test_sql_match_check(spark):
    d = data_dir("sf0.001")
    rows = _rows(spark, "sf0.001", distinct=False)
    timed = {r.feedback_doc_id: (r.sql_time, r.sql_message) for r in jobs.latest_sql_per_vote(spark, d).collect()}
    want = {}
    for vote, mood, _ in rows:
        if mood:
            own = [(r.event_time, r.message) for r, _, sql in rows
                   if sql and r.ecid and vote.parent_ecid and r.ecid[:36] == vote.parent_ecid[:36]]
            found = timed[vote.doc_id]
            want[vote.doc_id] = (("same" if found in own else "different") if found[0] and own
                                 else "time_only" if found[0] else "own_only" if own else "none")
    got = {r.doc_id: r.outcome for r in jobs.sql_match_check(spark, d).collect()}
    assert want and got == want


def test_user_return_after_vote(spark):
    for folder, days in (("odd", 7), ("sf0.001", 7), ("sf0.001", 2)):
        end = cursor_time(spark, data_dir(folder)).replace(tzinfo=None) - dt.timedelta(days=days)
        rows = [(r, mood) for r, mood, _ in _rows(spark, folder) if r.user_id is not None and r.event_time]
        asked = defaultdict(list)
        for r, _ in rows:
            if r.kind == "request":
                asked[r.user_id].append(r.event_time)
        want = {}
        for r, mood in rows:
            if mood and r.event_time <= end:
                n, back = want.get(mood, (0, 0))
                again = any(r.event_time < t <= r.event_time + dt.timedelta(days=days) for t in asked[r.user_id])
                want[mood] = (n + 1, back + again)
        got = jobs.user_return_after_vote(spark, data_dir(folder), window_days=days).collect()
        assert {r.feedback_category: (r.n_votes, r.n_followed) for r in got} == want
        assert all(r.share == r.n_followed / r.n_votes for r in got)
