-- Thumbs-down rows of feedback_with_lsql.
SELECT * FROM {{feedback_with_lsql}} f WHERE feedback_category = 'negative'
