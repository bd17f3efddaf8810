-- Dates whose published figures are missing or stale (DuckDB).
WITH r AS ($raw_rows),
both_books AS (SELECT process_dt FROM r GROUP BY process_dt HAVING count(DISTINCT book) = 2),
runs AS (
  SELECT coalesce(process_dt, CAST(start_time AS DATE) - 1) AS run_dt, start_time
  FROM run_log
  WHERE procedure_name IN ('funding_summary_daily', 'funding_summary_backdate') AND is_successful
),
ok AS (SELECT b.process_dt, max(runs.start_time) AS last_ok
       FROM both_books b LEFT JOIN runs ON runs.run_dt = b.process_dt GROUP BY b.process_dt),
late AS (
  SELECT ok.process_dt, count(r.process_dt) AS n
  FROM ok LEFT JOIN r
    ON r.process_dt BETWEEN date_trunc('month', ok.process_dt) AND ok.process_dt AND r.extract_ts > ok.last_ok
  GROUP BY ok.process_dt
)
SELECT ok.process_dt,
       CASE WHEN last_ok IS NULL THEN 'never_published' ELSE 'late_rows' END AS reason,
       last_ok,
       CASE WHEN last_ok IS NULL THEN 0 ELSE late.n END::BIGINT AS late_rows
FROM ok JOIN late USING (process_dt)
WHERE last_ok IS NULL OR late.n > 0
