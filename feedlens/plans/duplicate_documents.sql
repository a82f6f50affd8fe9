-- Data strings stored more than once.
SELECT data, count(*) AS copies, count(DISTINCT source_file) AS files, min(doc_id) AS first_doc_id
FROM raw_logs GROUP BY data HAVING count(*) >= 2
