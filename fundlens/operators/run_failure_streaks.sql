-- Consecutive failed runs per job and their recovery (DuckDB).
WITH n AS (
  SELECT *, sum(CASE WHEN is_successful THEN 1 ELSE 0 END)
              OVER (PARTITION BY procedure_name ORDER BY start_time, log_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM run_log
),
s AS (
  SELECT procedure_name, grp,
         arg_min(log_id, (start_time, log_id)) AS first_log_id, arg_max(log_id, (start_time, log_id)) AS last_log_id,
         count(*) AS runs, min(start_time) AS first_start, max(start_time) AS last_start
  FROM n WHERE NOT coalesce(is_successful, false) GROUP BY procedure_name, grp
)
SELECT s.procedure_name, first_log_id, last_log_id, runs, first_start, last_start, n.start_time AS recovered_at
FROM s LEFT JOIN n ON n.procedure_name = s.procedure_name AND n.grp = s.grp + 1 AND n.is_successful
