-- Accounts whose rule bucket changes between consecutive snapshots (DuckDB).
WITH s AS (
  SELECT book, account_id, process_dt, rule_code,
         lag(process_dt) OVER w AS prev_dt, lag(rule_code) OVER w AS prev_code
  FROM ($classified_rows)
  WINDOW w AS (PARTITION BY book, account_id ORDER BY process_dt)
)
SELECT book, account_id, process_dt, prev_dt, prev_code AS from_code, rule_code AS to_code
FROM s WHERE prev_dt IS NOT NULL AND prev_code <> rule_code
