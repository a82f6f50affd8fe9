-- Per thumbs-down vote (distinct ecid, parent_ecid), the first two rows of
-- its request trace by event_time, ecid, message.
WITH v AS (
  SELECT DISTINCT feedback_ecid, parent_ecid FROM {{vote_rows}} r
  WHERE feedback_category = 'negative' AND feedback_ecid IS NOT NULL AND parent_ecid IS NOT NULL
), t AS (
  SELECT v.feedback_ecid, v.parent_ecid, d.event_time, d.ecid, d.message,
         row_number() OVER (PARTITION BY v.feedback_ecid, v.parent_ecid
                            ORDER BY d.event_time ASC NULLS LAST, d.ecid ASC NULLS LAST,
                                     d.message ASC NULLS LAST) AS step
  FROM v JOIN {{log_details}} d ON substr(d.ecid, 1, 36) = substr(v.parent_ecid, 1, 36)
)
SELECT feedback_ecid, parent_ecid,
       max(CASE WHEN step = 1 THEN event_time END) AS anchor_time,
       max(CASE WHEN step = 2 THEN event_time END) AS next_time,
       max(CASE WHEN step = 2 THEN message END) AS next_message
FROM t GROUP BY 1, 2
