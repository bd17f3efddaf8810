-- Loans entering or leaving overdue between consecutive snapshots (DuckDB).
WITH s AS (
  SELECT account_id, process_dt, balance, day_past_due,
         lag(process_dt) OVER w AS prev_dt, lag(day_past_due) OVER w AS prev_dpd
  FROM ($clean_rows) WHERE book = 'loan'
  WINDOW w AS (PARTITION BY account_id ORDER BY process_dt)
)
SELECT account_id, process_dt,
       CASE WHEN day_past_due > 0 AND prev_dpd <= 0 THEN 'enter' ELSE 'cure' END AS transition,
       balance, greatest(day_past_due, prev_dpd) AS day_past_due
FROM s
WHERE prev_dt IS NOT NULL
  AND ((day_past_due > 0 AND prev_dpd <= 0) OR (day_past_due <= 0 AND prev_dpd > 0))
