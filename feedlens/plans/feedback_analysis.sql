-- Every vote paired with every log row sharing its parent ECID's first 36
-- characters (left outer), with seconds from that row to the vote.
SELECT
  v.user_id, v.utterance, v.datamodel_name, v.feedback, v.feedback_category,
  v.feedback_reason, v.feedback_details, v.feedback_time, v.feedback_ecid,
  v.parent_ecid, r.event_time AS request_time, r.ecid AS request_ecid,
  round((epoch_us(v.feedback_time) - epoch_us(r.event_time)) / 1000000.0, 3) AS elapsed_time
FROM {{vote_rows}} v
LEFT JOIN {{log_details}} r
  ON substr(r.ecid, 1, 36) = substr(v.parent_ecid, 1, 36)
