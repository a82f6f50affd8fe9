-- One-row health check of the load.
SELECT (SELECT count(*) FROM raw_logs) AS raw_rows,
       (SELECT count(*) FROM {{feedback_with_lsql}} f
         WHERE feedback_time > (SELECT CAST(last_processed_time AS TIMESTAMP) FROM ingest_cursor) - INTERVAL 1 HOUR) AS recent_votes,
       (SELECT count(*) FROM {{feedback_with_lsql}} f WHERE feedback_category = 'unknown') AS unknown_votes,
       (SELECT last_processed_time FROM ingest_cursor) AS last_processed_time,
       (SELECT count(*) FROM raw_logs) > 0
         AND (SELECT count(*) FROM {{feedback_with_lsql}} f
               WHERE feedback_time > (SELECT CAST(last_processed_time AS TIMESTAMP) FROM ingest_cursor) - INTERVAL 1 HOUR) > 0
         AND (SELECT count(*) FROM {{feedback_with_lsql}} f WHERE feedback_category = 'unknown') = 0 AS healthy
