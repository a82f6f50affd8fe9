-- Daily share of votes with a request and with LSQL.
SELECT CAST(feedback_time AS DATE) AS day, count(*) AS n, count(request_time) AS with_request,
       count(lsql) AS with_lsql, CAST(count(lsql) AS DOUBLE) / count(*) AS lsql_rate
FROM {{feedback_with_lsql}} f GROUP BY 1
