-- Satisfaction per UTC hour of the vote.
SELECT CAST(hour(feedback_time) AS INTEGER) AS hour, count(*) AS n,
       count(*) FILTER (WHERE feedback_category = 'positive') AS n_positive,
       count(*) FILTER (WHERE feedback_category = 'negative') AS n_negative,
       CAST(count(*) FILTER (WHERE feedback_category = 'positive') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE feedback_category IN ('positive', 'negative')), 0) AS satisfaction
FROM {{feedback_with_lsql}} f WHERE feedback_time IS NOT NULL GROUP BY 1
