-- The loaded deposit table (DuckDB).
SELECT process_dt, CAST(year(process_dt) * 10000 + month(process_dt) * 100 + day(process_dt) AS INTEGER) AS day_key,
       account_id, account_type, customer_id, customer_type, interest_rate, transfer_rate AS vof_rate, balance,
       open_date, maturity_date, close_date, funding_id
FROM ($clean_rows) WHERE book = 'deposit'
