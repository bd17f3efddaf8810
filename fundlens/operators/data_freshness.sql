-- Rows per published date and the newest date (DuckDB).
WITH s AS ($published_summary)
SELECT process_dt, count(*) AS rows, process_dt = (SELECT max(process_dt) FROM s) AS is_latest
FROM s GROUP BY process_dt
