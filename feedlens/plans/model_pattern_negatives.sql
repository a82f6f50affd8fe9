-- Thumbs-down per data model and LSQL hash, ranked per model.
SELECT datamodel_name, lsql_hash, n,
       CAST(row_number() OVER (PARTITION BY datamodel_name ORDER BY n DESC, lsql_hash) AS INTEGER) AS rank
FROM (SELECT datamodel_name, lsql_hash, count(*) AS n FROM {{feedback_with_lsql}} f
      WHERE feedback_category = 'negative' AND lsql_hash IS NOT NULL GROUP BY 1, 2) g
