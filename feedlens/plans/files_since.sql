-- Objects created after the cursor, oldest first.
SELECT object_name, created, size_bytes,
       CAST(row_number() OVER (ORDER BY created, object_name) AS INTEGER) AS load_order
FROM bucket_objects WHERE created > (SELECT last_processed_time FROM ingest_cursor)
