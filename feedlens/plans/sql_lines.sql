-- Detail rows holding generated logical SQL.
SELECT doc_id, user_id, event_time, message FROM {{log_details}} d
WHERE message LIKE '%SQL Request%' AND message LIKE '%SELECT%'
