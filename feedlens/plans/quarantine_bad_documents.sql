-- Raw rows that are not one valid JSON object, or have no readable event time.
SELECT r.doc_id, r.source_file,
       CASE WHEN NOT v.ok THEN 'invalid_json' ELSE 'bad_time' END AS reason,
       r.data
FROM raw_logs r
JOIN (
  SELECT doc_id,
         coalesce(json_type(j) = 'OBJECT'
           AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
           AND coalesce(len(json_keys(j, '$.data')) = len(list_distinct(json_keys(j, '$.data'))), true)
           AND coalesce(len(json_keys(j, '$.oracle')) = len(list_distinct(json_keys(j, '$.oracle'))), true)
           AND coalesce(len(json_keys(j, '$.data.additionalDetails')) = len(list_distinct(json_keys(j, '$.data.additionalDetails'))), true)
           AND coalesce(len(json_keys(j, '$.data.additionalDetails.feedback')) = len(list_distinct(json_keys(j, '$.data.additionalDetails.feedback'))), true),
           false) AS ok
  FROM (SELECT doc_id, CASE WHEN json_valid(data) THEN data END AS j FROM raw_logs) valid
) v USING (doc_id)
JOIN {{log_details}} d USING (doc_id)
WHERE NOT v.ok OR d.event_time IS NULL
