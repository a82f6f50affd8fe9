"""The field catalogue against a walk through the documents in plain Python."""

import datetime as dt
import json

from feedlens import jobs
from feedlens.plans.field_catalog import document_field_catalog
from feedlens.sources.tables import read_table
from tests.conftest import data_dir

TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean",
         type(None): "null"}


def _fields(node, path=""):
    for key, value in node.items():
        here = f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
        yield here, TYPES[type(value)]
        if isinstance(value, dict):
            yield from _fields(value, here)


def _catalog(documents):
    out = {}
    for text, time in documents:
        for field in _fields(json.loads(text)):
            n, first, last = out.get(field, (0, time, time))
            out[field] = n + 1, min(first, time), max(last, time)
    return out


def _got(catalog):
    rows = catalog.collect()
    out = {(r.path, r.type): (r.n_docs, r.first_seen, r.last_seen) for r in rows}
    assert len(out) == len(rows)
    return out


def test_catalog_of_stored_documents(spark):
    for folder in ("odd", "sf0.001"):
        d = data_dir(folder)
        bad = {r.doc_id for r in jobs.quarantine_bad_documents(spark, d).where("reason = 'invalid_json'").collect()}
        documents = [(r.data, r.file_time) for r in read_table(spark, d, "raw_logs").collect() if r.doc_id not in bad]
        catalog = jobs.document_field_catalog(spark, d)
        assert documents and _got(catalog) == _catalog(documents)
        mapped = {r.path for r in catalog.where("mapped").collect()}
        assert {"/time", "/data/ecid", "/data/additionalDetails/userId"} <= mapped
        assert "/data/additionalDetails/userid" not in mapped and "/data" not in mapped


def test_unusual_keys_and_values(spark):
    # Documents made up for the test.
    texts = ['{"a.b": 1, "a": {"b": 1.5, "~/": {"": {"deep": null}}}}', '{"a: BIGINT, b": 1}', '{"a": 1, "b": 1}',
             '{"a": [{"inside": 1}], "b": true}', '{"a": [], "b": "x"}', '{"A": {}, "`": 1e400}', "{}"]
    documents = [(t, dt.datetime(2024, 1, i + 1)) for i, t in enumerate(texts)]
    rows = [(i, t, time) for i, (t, time) in enumerate([*documents, ('{"broken": ', dt.datetime(2024, 2, 1))])]
    raw = spark.createDataFrame(rows, "doc_id long, data string, file_time timestamp")
    assert _got(document_field_catalog(raw)) == _catalog(documents)
    assert document_field_catalog(raw.where("false")).isEmpty()
