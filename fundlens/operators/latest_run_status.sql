-- Latest run's start and outcome (DuckDB).
SELECT max(start_time) AS start_time,
       CASE WHEN bool_and(coalesce(is_successful, false)) THEN 'OK' ELSE 'FAILED' END AS status
FROM run_log WHERE start_time = (SELECT max(start_time) FROM run_log) OR NOT EXISTS (SELECT 1 FROM run_log)
