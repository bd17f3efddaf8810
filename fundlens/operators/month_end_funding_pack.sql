-- Summary rows of the last published date of every month (DuckDB).
WITH s AS ($published_summary)
SELECT CAST(date_trunc('month', process_dt) AS DATE) AS month, *
FROM s
QUALIFY process_dt = max(process_dt) OVER (PARTITION BY date_trunc('month', process_dt))
