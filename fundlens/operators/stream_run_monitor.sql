-- Runs, failures and latest outcome per business date and job (DuckDB).
WITH r AS (SELECT *, coalesce(process_dt, CAST(start_time AS DATE) - 1) AS business_dt FROM run_log)
SELECT business_dt, procedure_name, count(*) AS runs,
       count(*) FILTER (WHERE is_successful IS NOT TRUE) AS failures,
       max(start_time) AS last_start,
       bool_and(coalesce(is_successful, false)) FILTER (WHERE start_time = lst) AS last_ok
FROM (SELECT *, max(start_time) OVER (PARTITION BY business_dt, procedure_name) AS lst FROM r)
GROUP BY business_dt, procedure_name
