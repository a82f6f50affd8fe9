-- Rows whose file came more than ten minutes after the event.
SELECT d.doc_id, d.event_time, r.file_time,
       (epoch_us(r.file_time) - epoch_us(d.event_time)) / 1000000.0 AS lateness_s,
       d.feedback IS NOT NULL AS is_vote
FROM {{log_details}} d JOIN raw_logs r ON r.doc_id = d.doc_id
WHERE d.event_time IS NOT NULL AND epoch_us(r.file_time) - epoch_us(d.event_time) > 600000000
