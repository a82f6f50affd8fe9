-- The ten LSQL hashes with most thumbs-down.
SELECT row_number() OVER (ORDER BY count(*) DESC, lsql_hash) AS rank,
       lsql_hash, count(*) AS n, min(lsql) AS sample_lsql
FROM {{feedback_with_lsql}} f
WHERE feedback_category = 'negative' AND lsql_hash IS NOT NULL
GROUP BY lsql_hash ORDER BY n DESC, lsql_hash LIMIT 10
