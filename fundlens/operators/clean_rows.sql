-- Clean snapshot rows of both books (DuckDB): the latest extract per key,
-- exact repeats once, keys whose latest versions differ rejected, then rows
-- breaking a constraint rejected.
SELECT * FROM (
  WITH raw AS (
    SELECT 'deposit' AS book, process_dt, account_id, account_type, customer_id, customer_type,
           interest_rate, vof_rate AS transfer_rate, balance, CAST(NULL AS INTEGER) AS day_past_due,
           open_date, maturity_date, close_date, funding_id, extract_ts
    FROM deposit_snapshots WHERE account_id IS NOT NULL
    UNION ALL
    SELECT 'loan', process_dt, account_id, account_type, customer_id, customer_type,
           interest_rate, cof_rate, balance, day_past_due,
           open_date, maturity_date, close_date, funding_id, extract_ts
    FROM loan_snapshots WHERE account_id IS NOT NULL
  ),
  versions AS (SELECT DISTINCT * FROM raw),
  latest AS (
    SELECT * FROM versions
    QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY book, process_dt, account_id)
  ),
  single AS (
    SELECT * FROM latest
    QUALIFY count(*) OVER (PARTITION BY book, process_dt, account_id) = 1
  )
  SELECT * FROM single
  WHERE customer_id IS NOT NULL
    AND funding_id IS NOT NULL
    AND funding_id IN (SELECT funding_id FROM funding_lines)
    AND coalesce(length(account_type), 0) <= 50
    AND coalesce(length(customer_type), 0) <= 50
    AND NOT (book = 'loan' AND day_past_due IS NULL)
)
