-- Rows per kind and distinct users per UTC day.
SELECT CAST(event_time AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'request') AS requests,
       count(*) FILTER (WHERE kind = 'sql') AS sql_lines,
       count(*) FILTER (WHERE kind = 'vote') AS votes,
       count(*) FILTER (WHERE kind = 'other') AS other,
       count(DISTINCT user_id) AS users
FROM {{log_kinds}} k GROUP BY 1
