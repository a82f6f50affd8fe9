-- Names differing only in case or spacing.
WITH v AS (
  SELECT 'user_id' AS field, user_id AS value FROM {{log_details}} d WHERE user_id IS NOT NULL
  UNION ALL
  SELECT 'datamodel_name', datamodel_name FROM {{log_details}} d WHERE datamodel_name IS NOT NULL
)
SELECT field, lower(trim(regexp_replace(value, '\s+', ' ', 'g'))) AS name_norm,
       count(DISTINCT value) AS variants, count(*) AS rows
FROM v GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
