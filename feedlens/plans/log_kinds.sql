-- Detail rows with their kind: vote, sql, request or other.
SELECT *, CASE WHEN feedback IS NOT NULL THEN 'vote'
               WHEN message LIKE '%SQL Request%' AND message LIKE '%SELECT%' THEN 'sql'
               WHEN message = 'Assistant request' THEN 'request'
               ELSE 'other' END AS kind
FROM {{log_details}} d
