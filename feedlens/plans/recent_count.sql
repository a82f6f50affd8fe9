-- Feedback rows newer than one hour before the ingest cursor.
SELECT count(*) AS row_count FROM {{feedback_with_lsql}} f
WHERE feedback_time > (SELECT CAST(last_processed_time AS TIMESTAMP) FROM ingest_cursor) - INTERVAL 1 HOUR
