-- Votes and satisfaction per normalised question and LSQL hash.
SELECT lower(trim(regexp_replace(utterance, '\s+', ' ', 'g'))) AS utterance_norm, lsql_hash,
       count(*) AS n,
       count(*) FILTER (WHERE feedback_category = 'positive') AS n_positive,
       count(*) FILTER (WHERE feedback_category = 'negative') AS n_negative,
       CAST(count(*) FILTER (WHERE feedback_category = 'positive') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE feedback_category IN ('positive', 'negative')), 0) AS satisfaction
FROM {{feedback_with_lsql}} f
WHERE utterance IS NOT NULL AND lsql_hash IS NOT NULL
  AND lower(trim(regexp_replace(utterance, '\s+', ' ', 'g'))) <> ''
GROUP BY 1, 2
