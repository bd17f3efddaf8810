-- Every account on every date from its first to its last row, with the row that holds then (DuckDB).
SELECT days.book, days.account_id, days.d, c.process_dt, c.balance, c.interest_rate, c.transfer_rate, c.line_id
FROM (
  SELECT book, account_id, CAST(unnest(generate_series(min(process_dt), max(process_dt), INTERVAL 1 DAY)) AS DATE) AS d
  FROM ($classified_rows) GROUP BY book, account_id
) days
ASOF JOIN ($classified_rows) c ON days.book = c.book AND days.account_id = c.account_id AND days.d >= c.process_dt
