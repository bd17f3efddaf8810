-- Accounts that the feed skipped on each date (DuckDB).
SELECT c.d AS process_dt, c.book,
       CAST(coalesce(sum(a.balance) FILTER (WHERE a.process_dt = c.d), 0) AS DECIMAL(38,0)) AS reported_balance,
       count(*) FILTER (WHERE a.process_dt < c.d) AS skipped_accounts,
       CAST(coalesce(sum(a.balance) FILTER (WHERE a.process_dt < c.d), 0) AS DECIMAL(38,0)) AS skipped_balance
FROM (
  SELECT book, CAST(unnest(generate_series(min(process_dt), max(process_dt), INTERVAL 1 DAY)) AS DATE) AS d
  FROM ($clean_rows) GROUP BY book
) c
LEFT JOIN ($account_days) a ON a.book = c.book AND a.d = c.d
GROUP BY c.d, c.book
