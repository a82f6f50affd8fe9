-- Newest landed file time and number of files.
SELECT coalesce(max(file_time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_processed_time,
       count(DISTINCT source_file) AS files_loaded FROM raw_logs
