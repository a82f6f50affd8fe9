-- Thumbs-down per data model and reason code, with the model share.
SELECT datamodel_name, feedback_reason, n,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY datamodel_name) AS share
FROM (SELECT datamodel_name, feedback_reason, count(*) AS n FROM {{feedback_with_lsql}} f
      WHERE feedback_category = 'negative' GROUP BY 1, 2) g
