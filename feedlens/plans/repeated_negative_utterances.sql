-- The twenty most disliked questions, normalised.
WITH k AS (
  SELECT lower(trim(regexp_replace(utterance, '\s+', ' ', 'g'))) AS utterance_norm, user_id, datamodel_name
  FROM {{feedback_with_lsql}} f WHERE feedback_category = 'negative' AND utterance IS NOT NULL
), g AS (
  SELECT utterance_norm, count(*) AS n, count(DISTINCT user_id) AS users,
         count(DISTINCT datamodel_name) AS models
  FROM k WHERE utterance_norm <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, utterance_norm) AS INTEGER) AS rank, utterance_norm, n, users, models
FROM g ORDER BY n DESC, utterance_norm LIMIT 20
