-- Every run, newest first (DuckDB).
SELECT log_id, procedure_name, process_dt, start_time,
       CASE WHEN is_successful THEN 'OK' ELSE 'Error' END AS result,
       (epoch(date_trunc('second', end_time)) - epoch(date_trunc('second', start_time)))::BIGINT AS seconds,
       error_log
FROM run_log ORDER BY start_time DESC, log_id DESC
