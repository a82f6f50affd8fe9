-- Objects listed later than their newest loaded file time.
SELECT b.object_name, b.created AS listed_created, r.loaded_file_time, r.raw_rows
FROM bucket_objects b JOIN (SELECT source_file, max(file_time) AS loaded_file_time, count(*) AS raw_rows
                            FROM raw_logs GROUP BY 1) r ON r.source_file = b.object_name
WHERE b.created > r.loaded_file_time
