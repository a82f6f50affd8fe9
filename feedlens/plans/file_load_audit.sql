-- Per source file: rows, distinct documents, invalid lines and load times.
SELECT r.source_file, max(r.file_time) AS file_time, count(*) AS rows,
       count(DISTINCT r.data) AS distinct_docs,
       count(*) FILTER (WHERE q.reason = 'invalid_json') AS invalid_json,
       min(r.ingested_at) AS first_ingested_at, max(r.ingested_at) AS last_ingested_at
FROM raw_logs r LEFT JOIN {{quarantine_bad_documents}} q USING (doc_id)
GROUP BY r.source_file
