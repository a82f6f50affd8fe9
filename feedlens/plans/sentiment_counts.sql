-- Feedback rows per sentiment.
SELECT feedback_category, count(*) AS n FROM {{feedback_with_lsql}} f GROUP BY 1
