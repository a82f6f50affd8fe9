-- Votes and satisfaction per data model.
SELECT datamodel_name, count(*) AS n,
       count(*) FILTER (WHERE feedback_category = 'positive') AS n_positive,
       count(*) FILTER (WHERE feedback_category = 'negative') AS n_negative,
       count(*) FILTER (WHERE feedback_category = 'unknown') AS n_unknown,
       CAST(count(*) FILTER (WHERE feedback_category = 'positive') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE feedback_category IN ('positive', 'negative')), 0) AS satisfaction
FROM {{feedback_with_lsql}} f GROUP BY datamodel_name
