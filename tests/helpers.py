"""Building small raw tables from JSON documents inside tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

def P(n) -> str:
    """An ID made of n left-padded with zeros to 36 characters."""
    return str(n).zfill(36)


def doc(time=None, message=None, ecid=None, user=None, feedback=None, reason=None,
        details=None, utterance=None, model=None, parent=None, tenant=None, compartment=None,
        category=None) -> str:
    """One log document; absent arguments are left out of the JSON."""
    ad = {k: v for k, v in [("feedback", feedback), ("feedbackCategory", reason),
                            ("feedbackDetails", details), ("utterance", utterance),
                            ("datamodelName", model), ("userId", user),
                            ("parentEcid", parent)] if v is not None}
    data = {k: v for k, v in [("category", category), ("message", message), ("ecid", ecid)]
            if v is not None}
    if ad:
        data["additionalDetails"] = ad
    out = {}
    if time is not None:
        out["time"] = time
    if tenant or compartment:
        out["oracle"] = {k: v for k, v in [("tenantid", tenant), ("compartmentid", compartment)] if v}
    out["data"] = data
    return json.dumps(out, ensure_ascii=False)


def raw_of(spark: SparkSession, docs: list[str]) -> DataFrame:
    """A raw table with one row per document text."""
    rows = [(i + 1, d, "f.log") for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id bigint, data string, source_file string")


# The base exchange: a request, its SQL line and a thumbs-down (made-up IDs,
# users and texts, invented for the tests).
REQUEST = dict(time="2024-01-01T10:00:00.000Z", message="Assistant request",
               ecid=P(1) + "-r", user="u1")
SQL = dict(time="2024-01-01T10:00:01.000Z",
           message="SQL Request, logical request hash: ab12\nSELECT revenue FROM sales",
           ecid="s1", user="u1")
VOTE = dict(time="2024-01-01T10:00:05.250Z", tenant="t1", compartment="c1", category="assistant",
            message="Feedback", ecid="f1", feedback="negative", reason="INCORRECT_ANSWER",
            details="wrong year", utterance="revenue last year", model="sales", user="u1",
            parent=P(1) + "-p")


def base_exchange(**changes) -> list[dict]:
    """The three base lines, each dict updated by changes['request'|'sql'|'vote']."""
    out = []
    for key, line in (("request", REQUEST), ("sql", SQL), ("vote", VOTE)):
        upd = changes.get(key, {})
        if upd is None:
            continue
        out.append({**line, **upd})
    return out
