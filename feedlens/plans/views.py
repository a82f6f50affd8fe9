"""Lasting SQL views over the raw table, for people who query by name.

The views are stored in the catalog as SQL text over the table's folder.  Each
query lists the folder again, so a view shows every load that has landed by
then, in any session and without a refresh.  They give the same rows as
``log_details``, ``feedback_analysis`` and ``feedback_with_lsql``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedlens.functions.feedback import LSQL_HASH_REGEX, LSQL_MAX_CHARS, SELECT_MARK, SQL_REQUEST_MARK
from feedlens.functions.json_fields import DETAIL_PATHS, EVENT_TIME_FORMAT, EVENT_TIME_REGEX, TIME_PATH
from feedlens.plans.feedback import ANALYSIS_COLUMNS, COLLAPSE_ORDER, ECID_PREFIX, LOOKBACK_SECONDS

SENTIMENT = """CASE
  WHEN lower(feedback) = 'positive' OR lower(feedback) LIKE '%up%' THEN 'positive'
  WHEN lower(feedback) = 'negative' OR lower(feedback) LIKE '%down%' THEN 'negative'
  WHEN lower(feedback_category) LIKE '%positive%' THEN 'positive'
  WHEN lower(feedback_category) LIKE '%negative%' THEN 'negative'
  ELSE 'unknown' END"""

VOTES = f"""SELECT doc_id, user_id, utterance, datamodel_name, feedback, {SENTIMENT} AS feedback_category,
  feedback_category AS feedback_reason, feedback_details, event_time AS feedback_time, ecid AS feedback_ecid, parent_ecid
FROM {{log_details}} WHERE feedback IS NOT NULL"""

ELAPSED = "(unix_millis(feedback_time) - unix_millis(request_time)) / 1000D AS elapsed_time"


def _scalar(path: str) -> str:
    """SQL for the text at ``path``: NULL for objects, arrays and empty text, numbers as written."""
    at, key = f"'$[0]{path[1:]}'", path.rsplit(".", 1)[1]
    value = f"try_variant_get(doc, {at}, 'string')"
    kind = f"substring(schema_of_variant(variant_get(doc, {at}, 'variant')), 1, 1)"
    written = (f"get(filter(regexp_extract_all(data, r'\"{key}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1), "
               f"n -> try_cast(n AS double) = try_variant_get(doc, {at}, 'double')), 0)")
    return f"CASE WHEN {value} = '' OR {kind} IN ('O', 'A') THEN NULL WHEN {kind} = 'D' THEN coalesce({written}, {value}) ELSE {value} END"


def log_details_sql(raw_path: str) -> str:
    """Detail rows of all documents in the folder of the raw table."""
    time = f"try_variant_get(doc, '$[0]{TIME_PATH[1:]}', 'string')"
    columns = ",\n  ".join(f"{_scalar(path)} AS {name}" for name, path in DETAIL_PATHS)
    # The array keeps every document from being parsed once per column.
    return f"""SELECT doc_id,
  {columns},
  CASE WHEN {time} RLIKE r'{EVENT_TIME_REGEX}' THEN try_to_timestamp({time}, "{EVENT_TIME_FORMAT}") END AS event_time
FROM (
  SELECT doc_id, data, explode(array(CASE WHEN variant_get(parsed, '$[2]', 'variant') IS NULL
    AND try_variant_get(parsed, '$[1]', 'int') = hash(data) AND data RLIKE r'^[ \\t\\r\\n]*\\{{' THEN parsed END)) AS doc
  FROM (SELECT doc_id, data, try_parse_json(concat('[', data, ',', CAST(hash(data) AS string), ']')) AS parsed
        FROM parquet.`{raw_path.replace('`', '``')}`))"""


def feedback_analysis_sql(log_details: str) -> str:
    """Every vote with every row of its request."""
    columns = ", ".join(c for c in ANALYSIS_COLUMNS if c != "elapsed_time")
    return f"""SELECT {columns}, {ELAPSED}
FROM ({VOTES.format(log_details=log_details)}) LEFT JOIN (
  SELECT substring(ecid, 1, {ECID_PREFIX}) AS prefix, ecid AS request_ecid, event_time AS request_time
  FROM {log_details} WHERE ecid IS NOT NULL) ON substring(parent_ecid, 1, {ECID_PREFIX}) = prefix"""


def feedback_with_lsql_sql(log_details: str) -> str:
    """One row per vote ECID with the user's latest SQL line before the vote.

    Votes and SQL lines of a user share one timeline, cut into stretches as
    long as the lookback; SQL lines stand in the next stretch as well.
    """
    width = LOOKBACK_SECONDS * 1_000_000
    order = ", ".join(f"{c} {'ASC' if up else 'DESC'} NULLS LAST" for c, up in COLLAPSE_ORDER)
    return f"""WITH asked AS (
  SELECT v.*, request_time FROM ({VOTES.format(log_details=log_details)}) v LEFT JOIN (
    SELECT substring(ecid, 1, {ECID_PREFIX}) AS prefix, min(event_time) AS request_time
    FROM {log_details} WHERE ecid IS NOT NULL GROUP BY ALL) ON substring(parent_ecid, 1, {ECID_PREFIX}) = prefix),
timeline AS (
  SELECT user_id AS owner, explode(array(stretch, stretch + 1)) AS stretch, event_time AS at, 0 AS is_vote, message AS tie,
    struct(event_time AS sql_time, message AS sql_message) AS line, NULL AS vote
  FROM (SELECT *, floor(unix_micros(event_time) / {width}) AS stretch FROM {log_details}
        WHERE contains(message, '{SQL_REQUEST_MARK}') AND contains(message, '{SELECT_MARK}')
          AND user_id IS NOT NULL AND event_time IS NOT NULL)
  UNION ALL
  SELECT user_id, coalesce(floor(unix_micros(feedback_time) / {width}), doc_id), feedback_time, 1, NULL, NULL, struct(*) FROM asked),
matched AS (
  SELECT vote, is_vote, at, last(line, true) OVER (PARTITION BY owner, stretch ORDER BY at, is_vote, tie
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS line FROM timeline),
candidates AS (
  SELECT vote.*, near.sql_time, near.sql_message FROM (
    SELECT vote, CASE WHEN line.sql_time >= at - INTERVAL {LOOKBACK_SECONDS} SECONDS THEN line END AS near FROM matched WHERE is_vote = 1)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feedback_ecid ORDER BY {order}) AS place FROM candidates)
SELECT user_id, utterance, feedback, feedback_category, feedback_reason, feedback_details, datamodel_name,
  {ELAPSED}, request_time, feedback_time,
  substring(sql_message, instr(sql_message, '{SELECT_MARK}'), {LSQL_MAX_CHARS}) AS lsql,
  nullif(regexp_extract(sql_message, r'{LSQL_HASH_REGEX}', 1), '') AS lsql_hash
FROM ranked WHERE place = 1"""


def create_feedback_views(spark: SparkSession, raw_path: str, prefix: str = "") -> list[str]:
    """Creates or replaces the views log_details, feedback_analysis and
    feedback_with_lsql over the raw table's folder; returns their names.

    ``prefix`` goes before the names, such as ``analytics.`` for a database.
    """
    details = f"{prefix}log_details"
    # In full, since the session may have a temporary view of that name, which lasting ones can't refer to.
    source = details if "." in prefix else f"`{spark.catalog.currentCatalog()}`.`{spark.catalog.currentDatabase()}`.{details}"
    views = {details: log_details_sql(raw_path), f"{prefix}feedback_analysis": feedback_analysis_sql(source),
             f"{prefix}feedback_with_lsql": feedback_with_lsql_sql(source)}
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")
    return list(views)
