-- The run that wrote each published date (DuckDB).
SELECT s.process_dt, r.log_id, r.procedure_name, r.start_time AS started_at, r.end_time AS written_at
FROM (SELECT DISTINCT process_dt FROM ($published_summary)) s
LEFT JOIN (
  SELECT *, coalesce(process_dt, CAST(start_time AS DATE) - 1) AS of_dt FROM run_log
  WHERE procedure_name IN ('funding_summary_daily', 'funding_summary_backdate') AND is_successful
  QUALIFY row_number() OVER (PARTITION BY of_dt ORDER BY start_time DESC, log_id DESC) = 1
) r ON r.of_dt = s.process_dt
