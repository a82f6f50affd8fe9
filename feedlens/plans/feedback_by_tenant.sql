-- Votes and satisfaction per tenancy and compartment.
SELECT d.tenant_id, d.compartment_id, count(*) AS n,
       count(*) FILTER (WHERE v.feedback_category = 'positive') AS n_positive,
       count(*) FILTER (WHERE v.feedback_category = 'negative') AS n_negative,
       CAST(count(*) FILTER (WHERE v.feedback_category = 'positive') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE v.feedback_category IN ('positive', 'negative')), 0) AS satisfaction
FROM {{vote_rows}} v JOIN {{log_details}} d ON d.doc_id = v.doc_id GROUP BY 1, 2
