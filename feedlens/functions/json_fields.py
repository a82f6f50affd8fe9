"""Reading scalar fields out of JSON log documents, all JVM-side.

A document is parsed once into a VARIANT.  To reject documents that a
lenient parser would half-accept (trailing text after the object, such as an
extra closing brace), the line is parsed inside a two-element array
``[<line>,0]``: a well-formed single object gives exactly two elements.
Duplicate keys at any level make the parse fail, as required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output column -> JSON path of the thirteen detail fields (the event time
# is parsed separately from $.time).
DETAIL_PATHS = [
    ("tenant_id", "$.oracle.tenantid"),
    ("compartment_id", "$.oracle.compartmentid"),
    ("category", "$.data.category"),
    ("message", "$.data.message"),
    ("feedback", "$.data.additionalDetails.feedback"),
    ("feedback_category", "$.data.additionalDetails.feedbackCategory"),
    ("feedback_details", "$.data.additionalDetails.feedbackDetails"),
    ("utterance", "$.data.additionalDetails.utterance"),
    ("datamodel_name", "$.data.additionalDetails.datamodelName"),
    ("user_id", "$.data.additionalDetails.userId"),
    ("ecid", "$.data.ecid"),
    ("parent_ecid", "$.data.additionalDetails.parentEcid"),
]
TIME_PATH = "$.time"

# Accepted event-time text: second precision or 1-3 fraction digits, then Z.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]X"

_JSON_WS_THEN_BRACE = r"^[ \t\r\n]*\{"


def _wrapped(text: Column) -> Column:
    # The closing element is a hash of the text, which text after the document
    # cannot imitate.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.hash(text).cast("string"), F.lit("]")))


def _single_object(wrapped: Column, text: Column) -> Column:
    return (wrapped.isNotNull()
            & F.variant_get(wrapped, "$[2]", "variant").isNull()
            & (F.try_variant_get(wrapped, "$[1]", "int") == F.hash(text))
            & text.rlike(_JSON_WS_THEN_BRACE))


def parse_document(text: Column) -> Column:
    """Parse one JSON line; NULL unless it is exactly one valid JSON object.

    The result is a VARIANT array ``[document, hash]``; use :func:`json_scalar`
    with ordinary ``$.a.b`` paths on it.  Inside a DataFrame prefer
    :func:`with_document`, which guarantees a single parse per row.
    """
    wrapped = _wrapped(text)
    return F.when(_single_object(wrapped, text), wrapped)


def with_document(df: DataFrame, text_col: str, out_col: str = "__doc") -> DataFrame:
    """Adds ``out_col``, the parsed document (see :func:`parse_document`).

    The parse sits in its own projection, referenced by the validity test
    and the result, so each row is parsed exactly once; the one-element
    explode after it keeps Catalyst from copying the parse into filters
    pushed down from later steps.
    """
    parsed = df.withColumn("__wrapped", _wrapped(F.col(text_col)))
    valid = _single_object(F.col("__wrapped"), F.col(text_col))
    return (parsed.withColumn(out_col, F.explode(F.array(F.when(valid, F.col("__wrapped")))))
            .drop("__wrapped"))


def document_is_valid(doc: Column) -> Column:
    """True where :func:`parse_document` produced a document."""
    return doc.isNotNull()


def _inner(path: str) -> str:
    return "$[0]" + path[1:]


def _written_number(doc: Column, path: str, source: Column) -> Column:
    """The number at ``path`` as it is written in ``source``, the document's text.

    Looks for the path's last key followed by a number of the same value.
    """
    key = path.rsplit(".", 1)[1]
    value = F.try_variant_get(doc, _inner(path), "double")
    written = F.regexp_extract_all(source, F.lit(f'"{key}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.get(F.filter(written, lambda number: number.try_cast("double") == value), F.lit(0))


def json_scalar(doc: Column, path: str, max_value_bytes: int | None = None,
                source: Column | None = None) -> Column:
    """Scalar text at ``path`` of a parsed document.

    NULL when the path is absent, the value is JSON null, an object, an array
    or the empty string.  Numbers and booleans come back as their JSON text,
    strings unchanged.  ``max_value_bytes`` optionally nulls longer values.
    Parsing shortens fractions and exponents (``12.50``, ``1e3``); with
    ``source``, the document's text, they come back as written.
    """
    p = _inner(path)
    text = F.try_variant_get(doc, p, "string")
    kind = F.substring(F.schema_of_variant(F.variant_get(doc, p, "variant")), 1, 1)
    keep = text.isNotNull() & (text != F.lit("")) & ~kind.isin("O", "A")
    if source is not None:
        # D: DECIMAL or DOUBLE.
        text = F.when(kind == "D", F.coalesce(_written_number(doc, path, source), text)).otherwise(text)
    if max_value_bytes is not None:
        keep = keep & (F.octet_length(text) <= F.lit(max_value_bytes))
    return F.when(keep, text)


def parse_event_time(text: Column) -> Column:
    """UTC instant of ``YYYY-MM-DDTHH:MM:SS[.f{1,3}]Z`` text, else NULL.

    The zone designator is parsed as an offset, so the session time zone
    does not change the instant.
    """
    return F.when(text.rlike(EVENT_TIME_REGEX),
                  F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)))


def event_time(doc: Column) -> Column:
    """The document's ``$.time`` as a timestamp (see :func:`parse_event_time`)."""
    return parse_event_time(json_scalar(doc, TIME_PATH))
