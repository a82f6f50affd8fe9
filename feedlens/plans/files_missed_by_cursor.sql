-- Non-empty objects at or before the cursor never loaded.
SELECT b.object_name, b.created, b.size_bytes,
       (epoch_us((SELECT last_processed_time FROM ingest_cursor)) - epoch_us(b.created)) / 1000000.0 AS gap_s
FROM bucket_objects b
WHERE b.size_bytes > 0 AND b.created <= (SELECT last_processed_time FROM ingest_cursor)
  AND b.object_name NOT IN (SELECT source_file FROM raw_logs)
