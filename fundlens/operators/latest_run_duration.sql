-- Seconds of the latest run, counting second boundaries crossed (DuckDB).
SELECT (epoch(date_trunc('second', max(end_time))) - epoch(date_trunc('second', max(start_time))))::BIGINT AS seconds
FROM run_log WHERE start_time = (SELECT max(start_time) FROM run_log)
