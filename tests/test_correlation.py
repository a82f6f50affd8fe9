import datetime as dt

from feedlens.plans.details import log_details
from feedlens.plans.feedback import feedback_analysis, feedback_with_lsql
from tests.helpers import P, base_exchange, doc, raw_of


def _run(spark, lines, extra=()):
    docs = [doc(**l) for l in lines] + [doc(**l) for l in extra]
    details = log_details(raw_of(spark, docs))
    return feedback_analysis(details).collect(), feedback_with_lsql(details).collect()


def _t(h, m, s, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us)


def _naive(v):
    return v.replace(tzinfo=None) if v is not None else None


def test_base_exchange(spark):
    v1, v2 = _run(spark, base_exchange())
    assert len(v1) == 1 and len(v2) == 1
    r = v2[0]
    assert (r.user_id, r.utterance, r.datamodel_name) == ("u1", "revenue last year", "sales")
    assert (r.feedback, r.feedback_category, r.feedback_reason) == ("negative", "negative", "INCORRECT_ANSWER")
    assert r.feedback_details == "wrong year"
    assert _naive(r.request_time) == _t(10, 0, 0) and _naive(r.feedback_time) == _t(10, 0, 5, 250000)
    assert r.elapsed_time == 5.25
    assert (r.lsql, r.lsql_hash) == ("SELECT revenue FROM sales", "ab12")


def test_no_request(spark):
    for change in ({"request": None}, {"request": {"ecid": P(2) + "-r"}}):
        v1, v2 = _run(spark, base_exchange(**change))
        assert len(v1) == 1 and v2[0].request_time is None and v2[0].elapsed_time is None
        assert v2[0].lsql == "SELECT revenue FROM sales"


def test_request_fanout_keeps_earliest(spark):
    v1, v2 = _run(spark, base_exchange(sql={"ecid": P(1) + "-s"}))
    assert sorted(r.elapsed_time for r in v1) == [4.25, 5.25]
    assert v2[0].elapsed_time == 5.25
    v1, v2 = _run(spark, base_exchange(vote={"ecid": P(1) + "-f"}))
    assert sorted(r.elapsed_time for r in v1) == [0.0, 5.25]
    assert v2[0].elapsed_time == 5.25


def test_elapsed_sign_and_span(spark):
    _, v2 = _run(spark, base_exchange(request={"time": "2024-01-01T10:00:10.000Z"}))
    assert v2[0].elapsed_time == -4.75
    _, v2 = _run(spark, base_exchange(request={"time": "2023-12-31T08:59:04.125Z"}))
    assert v2[0].elapsed_time == 90061.125


def test_lookback_bounds(spark):
    for t, matched in [("2024-01-01T09:50:05.250Z", True), ("2024-01-01T10:00:05.250Z", True),
                       ("2024-01-01T09:50:05.249Z", False), ("2024-01-01T10:00:05.251Z", False)]:
        _, v2 = _run(spark, base_exchange(sql={"time": t}))
        assert (v2[0].lsql is not None) == matched, t
        assert (v2[0].lsql_hash is not None) == matched, t


def test_user_must_match(spark):
    _, v2 = _run(spark, base_exchange(sql={"user": "u2"}))
    assert v2[0].lsql is None
    lines = base_exchange()
    for line in lines[1:]:
        line.pop("user")
    _, v2 = _run(spark, lines)
    assert v2[0].lsql is None


def test_latest_sql_wins_and_ties(spark):
    later = dict(time="2024-01-01T10:00:02.000Z", message="SQL Request SELECT later", user="u1", ecid="s2")
    _, v2 = _run(spark, base_exchange(), [later])
    assert v2[0].lsql == "SELECT later" and v2[0].lsql_hash is None
    tie = dict(time="2024-01-01T10:00:01.000Z", message="SQL Request, logical request hash: zz99 SELECT z",
               user="u1", ecid="s3")
    _, v2 = _run(spark, base_exchange(), [tie])
    assert v2[0].lsql_hash == "zz99"


def test_votes_and_ecid_groups(spark):
    f2 = {**base_exchange()[2], "time": "2024-01-01T10:00:06.000Z", "ecid": "f2"}
    _, v2 = _run(spark, base_exchange(), [f2])
    assert len(v2) == 2 and len({r.lsql for r in v2}) == 1
    again = {**base_exchange()[2], "time": "2024-01-01T10:00:06.000Z", "feedback": "positive"}
    v1, v2 = _run(spark, base_exchange(), [again])
    assert len(v1) == 2 and len(v2) == 1 and v2[0].feedback == "positive"
    lines = base_exchange()
    lines[2].pop("ecid")
    second = {**lines[2], "time": "2024-01-01T10:00:07.000Z"}
    v1, v2 = _run(spark, lines, [second])
    assert len(v1) == 2 and len(v2) == 1


def test_lsql_extraction(spark):
    cases = [
        ("SQL Request select x", None, None),
        ("sql request SELECT x", None, None),
        ("SQL Request SELECT x", "SELECT x", None),
        ("SQL Request, Logical Request Hash:AB-12 SELECT y", "SELECT y", "AB"),
        ("SQL Request SELECTED x SELECT y", "SELECTED x SELECT y", None),
        ("SQL Request SELECT " + "q" * 3500 + " logical request hash: h1", None, "h1"),
    ]
    for message, lsql, lsql_hash in cases:
        _, v2 = _run(spark, base_exchange(sql={"message": message}))
        got = v2[0]
        if lsql is None and lsql_hash is None:
            assert got.lsql is None
        if lsql is not None:
            assert got.lsql == lsql
        assert got.lsql_hash == lsql_hash
    _, v2 = _run(spark, base_exchange(sql={"message": cases[-1][0]}))
    assert len(v2[0].lsql) == 3000


def test_drill_down_steps(spark):
    from feedlens.plans.drilldown import next_event, trace_feedback
    details = log_details(raw_of(spark, [doc(**l) for l in base_exchange()]))
    rows = next_event(details).collect()
    assert len(rows) == 1 and rows[0].next_message is None
    assert _naive(rows[0].anchor_time) == _t(10, 0, 0)
    details = log_details(raw_of(spark, [doc(**l) for l in base_exchange(sql={"ecid": P(1) + "-s"})]))
    rows = next_event(details).collect()
    assert rows[0].next_message.startswith("SQL Request")
    assert sorted(r.step for r in trace_feedback(details).collect()) == [1, 2]
    assert next_event(details, exact=True).count() == 0
