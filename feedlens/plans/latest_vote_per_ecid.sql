-- Votes collapsed per ECID to the latest one.
WITH r AS (
  SELECT feedback_ecid, feedback_time, feedback, feedback_category,
         count(*) OVER (PARTITION BY feedback_ecid) AS n_votes,
         row_number() OVER (PARTITION BY feedback_ecid ORDER BY feedback_time DESC NULLS LAST,
                            feedback ASC NULLS LAST, feedback_reason ASC NULLS LAST) AS rn
  FROM {{vote_rows}} v
)
SELECT feedback_ecid, n_votes, feedback_time, feedback, feedback_category FROM r WHERE rn = 1
