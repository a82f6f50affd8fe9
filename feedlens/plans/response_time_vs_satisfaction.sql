-- Satisfaction per 60-second elapsed-time bucket.
SELECT CAST(floor(elapsed_time / 60) * 60 AS BIGINT) AS bucket_start_s, count(*) AS n,
       CAST(count(*) FILTER (WHERE feedback_category = 'positive') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE feedback_category IN ('positive', 'negative')), 0) AS satisfaction,
       avg(elapsed_time) AS avg_elapsed
FROM {{feedback_with_lsql}} f GROUP BY 1
