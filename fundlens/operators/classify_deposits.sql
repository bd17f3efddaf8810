-- Tenor bucket code of every clean deposit row (DuckDB).
SELECT process_dt, account_id, CAST(maturity_date - open_date AS INTEGER) AS tenor_days, rule_code AS funding_code
FROM ($classified_rows) WHERE book = 'deposit'
