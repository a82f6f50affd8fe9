-- Every thumbs-down with its request's log rows, numbered by time order.
WITH v AS (
  SELECT DISTINCT feedback_ecid, parent_ecid FROM {{vote_rows}} r
  WHERE feedback_category = 'negative' AND feedback_ecid IS NOT NULL AND parent_ecid IS NOT NULL
)
SELECT v.feedback_ecid, v.parent_ecid,
       CAST(row_number() OVER (PARTITION BY v.feedback_ecid, v.parent_ecid
                               ORDER BY d.event_time ASC NULLS LAST, d.ecid ASC NULLS LAST,
                                        d.message ASC NULLS LAST) AS INTEGER) AS step,
       d.event_time, d.ecid, d.message
FROM v JOIN {{log_details}} d ON substr(d.ecid, 1, 36) = substr(v.parent_ecid, 1, 36)
