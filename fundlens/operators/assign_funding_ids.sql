-- Report line of every clean row (DuckDB).
SELECT book, process_dt, account_id, rule_code, CAST(line_id AS INTEGER) AS funding_id FROM ($classified_rows)
