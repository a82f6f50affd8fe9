-- Latest same-user SQL line within ten minutes up to each vote.
WITH c AS (
  SELECT v.doc_id AS feedback_doc_id, s.event_time AS sql_time, s.message AS sql_message,
         row_number() OVER (PARTITION BY v.doc_id ORDER BY s.event_time DESC NULLS LAST,
                            s.message DESC NULLS LAST) AS rn
  FROM {{vote_rows}} v LEFT JOIN {{sql_lines}} s
    ON s.user_id = v.user_id
   AND s.event_time BETWEEN v.feedback_time - INTERVAL 10 MINUTE AND v.feedback_time
)
SELECT feedback_doc_id, sql_time, sql_message FROM c WHERE rn = 1
