-- Both raw feeds stacked, before merging (DuckDB).
SELECT 'deposit' AS book, process_dt, account_id, account_type, customer_id, customer_type,
       interest_rate, vof_rate AS transfer_rate, balance, CAST(NULL AS INTEGER) AS day_past_due,
       open_date, maturity_date, close_date, funding_id, extract_ts
FROM deposit_snapshots
UNION ALL
SELECT 'loan', process_dt, account_id, account_type, customer_id, customer_type,
       interest_rate, cof_rate, balance, day_past_due, open_date, maturity_date, close_date, funding_id, extract_ts
FROM loan_snapshots
