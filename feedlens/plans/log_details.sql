-- Thirteen detail columns per raw document, for checking log_details.
-- Invalid JSON: not one object, trailing text, or a duplicate key in any of
-- the document's objects.  Values that are objects, arrays, JSON null or ''
-- are NULL; event_time accepts YYYY-MM-DDTHH:MM:SS[.f{1,3}]Z only.
SELECT
  doc_id,
  CASE WHEN ok THEN tenant_id END AS tenant_id,
  CASE WHEN ok THEN compartment_id END AS compartment_id,
  CASE WHEN ok THEN category END AS category,
  CASE WHEN ok THEN message END AS message,
  CASE WHEN ok THEN feedback END AS feedback,
  CASE WHEN ok THEN feedback_category END AS feedback_category,
  CASE WHEN ok THEN feedback_details END AS feedback_details,
  CASE WHEN ok THEN utterance END AS utterance,
  CASE WHEN ok THEN datamodel_name END AS datamodel_name,
  CASE WHEN ok THEN user_id END AS user_id,
  CASE WHEN ok THEN ecid END AS ecid,
  CASE WHEN ok THEN parent_ecid END AS parent_ecid,
  CASE WHEN ok AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
       THEN try_cast(replace(replace(time_text, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS event_time
FROM (
  SELECT
    doc_id,
    coalesce(json_type(j) = 'OBJECT'
      AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
      AND coalesce(len(json_keys(j, '$.data')) = len(list_distinct(json_keys(j, '$.data'))), true)
      AND coalesce(len(json_keys(j, '$.oracle')) = len(list_distinct(json_keys(j, '$.oracle'))), true)
      AND coalesce(len(json_keys(j, '$.data.additionalDetails')) = len(list_distinct(json_keys(j, '$.data.additionalDetails'))), true)
      AND coalesce(len(json_keys(j, '$.data.additionalDetails.feedback')) = len(list_distinct(json_keys(j, '$.data.additionalDetails.feedback'))), true),
      false) AS ok,
    CASE WHEN json_type(j, '$.oracle.tenantid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.oracle.tenantid'), '') END AS tenant_id,
    CASE WHEN json_type(j, '$.oracle.compartmentid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.oracle.compartmentid'), '') END AS compartment_id,
    CASE WHEN json_type(j, '$.data.category') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.category'), '') END AS category,
    CASE WHEN json_type(j, '$.data.message') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.message'), '') END AS message,
    CASE WHEN json_type(j, '$.data.additionalDetails.feedback') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.additionalDetails.feedback'), '') END AS feedback,
    CASE WHEN json_type(j, '$.data.additionalDetails.feedbackCategory') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.additionalDetails.feedbackCategory'), '') END AS feedback_category,
    CASE WHEN json_type(j, '$.data.additionalDetails.feedbackDetails') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.additionalDetails.feedbackDetails'), '') END AS feedback_details,
    CASE WHEN json_type(j, '$.data.additionalDetails.utterance') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.additionalDetails.utterance'), '') END AS utterance,
    CASE WHEN json_type(j, '$.data.additionalDetails.datamodelName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.additionalDetails.datamodelName'), '') END AS datamodel_name,
    CASE WHEN json_type(j, '$.data.additionalDetails.userId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.additionalDetails.userId'), '') END AS user_id,
    CASE WHEN json_type(j, '$.data.ecid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.ecid'), '') END AS ecid,
    CASE WHEN json_type(j, '$.data.additionalDetails.parentEcid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN nullif(json_extract_string(j, '$.data.additionalDetails.parentEcid'), '') END AS parent_ecid,
    CASE WHEN json_type(j, '$.time') = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS time_text
  FROM (SELECT doc_id, CASE WHEN json_valid(data) THEN data END AS j FROM raw_logs) valid
) parsed
