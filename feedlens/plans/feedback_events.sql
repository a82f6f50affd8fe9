-- Detail rows that carry a vote.
SELECT * FROM {{log_details}} d WHERE feedback IS NOT NULL
