-- Rows of the raw table.
SELECT count(*) AS row_count FROM raw_logs
