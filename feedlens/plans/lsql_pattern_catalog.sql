-- Per LSQL hash: lines, users, first and last seen, sample.
SELECT e.lsql_hash, count(*) AS n_lines, count(DISTINCT s.user_id) AS n_users,
       min(s.event_time) AS first_seen, max(s.event_time) AS last_seen, min(e.lsql) AS sample_lsql
FROM {{lsql_extract}} e JOIN {{sql_lines}} s ON s.doc_id = e.doc_id
WHERE e.lsql_hash IS NOT NULL GROUP BY e.lsql_hash
