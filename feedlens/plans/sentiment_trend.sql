-- Feedback rows per UTC day and sentiment.
SELECT CAST(date_trunc('day', feedback_time) AS TIMESTAMP) AS period, feedback_category, count(*) AS n
FROM {{feedback_with_lsql}} f GROUP BY 1, 2
