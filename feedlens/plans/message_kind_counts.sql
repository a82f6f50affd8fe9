-- Rows per category and kind.
SELECT category, kind, count(*) AS n FROM {{log_kinds}} k GROUP BY 1, 2
