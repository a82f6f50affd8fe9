-- Votes matching two or more request rows.
SELECT v.doc_id AS feedback_doc_id, count(*) AS matches
FROM {{vote_rows}} v JOIN {{log_details}} r ON substr(r.ecid, 1, 36) = substr(v.parent_ecid, 1, 36)
GROUP BY v.doc_id HAVING count(*) >= 2
