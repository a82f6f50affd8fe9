-- One flattened row per distinct log_id of the service log.
SELECT DISTINCT
  log_id, received_at,
  nullif(oracle.tenantid, '') AS tenant_id, nullif(oracle.compartmentid, '') AS compartment_id,
  nullif(data.category, '') AS category, nullif(data.message, '') AS message,
  nullif(data.ecid, '') AS ecid,
  nullif(data.additionalDetails.feedback, '') AS feedback,
  nullif(data.additionalDetails.feedbackCategory, '') AS feedback_category,
  nullif(data.additionalDetails.feedbackDetails, '') AS feedback_details,
  nullif(data.additionalDetails.utterance, '') AS utterance,
  nullif(data.additionalDetails.datamodelName, '') AS datamodel_name,
  nullif(data.additionalDetails.userId, '') AS user_id,
  nullif(data.additionalDetails.parentEcid, '') AS parent_ecid,
  CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
       THEN try_cast(replace(replace(time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS event_time
FROM service_log
