-- Files, rows and load delay per UTC day of file time.
SELECT CAST(file_time AS DATE) AS day, count(DISTINCT source_file) AS files, count(*) AS rows,
       avg(epoch_us(ingested_at) - epoch_us(file_time)) / 1000000.0 AS avg_delay_s,
       max(epoch_us(ingested_at) - epoch_us(file_time)) / 1000000.0 AS max_delay_s
FROM raw_logs GROUP BY 1
