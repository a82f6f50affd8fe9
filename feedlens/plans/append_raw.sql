-- The raw table after appending every non-blank pending line.
SELECT data, source_file, file_time FROM raw_logs
UNION ALL
SELECT p.line, p.object_name, b.created
FROM pending_lines p JOIN bucket_objects b USING (object_name)
WHERE NOT regexp_full_match(p.line, '\s*')
