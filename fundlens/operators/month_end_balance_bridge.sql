-- Causes of each line's change between month-end reports (DuckDB).
WITH classified AS ($classified_rows),
ends AS (SELECT max(process_dt) AS d FROM ($published_summary) GROUP BY date_trunc('month', process_dt)),
periods AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM ends QUALIFY p IS NOT NULL),
accounts AS (SELECT book, account_id, min(process_dt) AS first_dt, max(process_dt) AS last_dt FROM classified GROUP BY ALL),
states AS (
  SELECT t.d, t.p, a.book, a.first_dt, a.last_dt, b.line_id AS old_line, coalesce(b.balance, 0) AS old_balance,
         e.line_id AS new_line, coalesce(e.balance, 0) AS new_balance
  FROM periods t CROSS JOIN accounts a
  LEFT JOIN classified b ON b.book = a.book AND b.account_id = a.account_id AND b.process_dt = t.p
  LEFT JOIN classified e ON e.book = a.book AND e.account_id = a.account_id AND e.process_dt = t.d
),
entries AS (
  SELECT d, book, old_line AS line, old_balance AS opening, 0 AS opened,
         CASE WHEN new_line IS NULL AND last_dt <= d THEN -old_balance ELSE 0 END AS closed,
         CASE WHEN new_line <> old_line THEN -old_balance ELSE 0 END AS moved, 0 AS changed,
         CASE WHEN new_line IS NULL AND last_dt > d THEN -old_balance ELSE 0 END AS feed_gap, 0 AS closing
  FROM states WHERE old_line IS NOT NULL
  UNION ALL
  SELECT d, book, new_line, 0, CASE WHEN old_line IS NULL AND first_dt >= p THEN new_balance ELSE 0 END, 0,
         CASE WHEN new_line <> old_line THEN old_balance ELSE 0 END,
         CASE WHEN old_line IS NOT NULL THEN new_balance - old_balance ELSE 0 END,
         CASE WHEN old_line IS NULL AND first_dt < p THEN new_balance ELSE 0 END, new_balance
  FROM states WHERE new_line IS NOT NULL
)
SELECT d AS process_dt, book, line AS funding_id,
       CAST(sum(opening) AS DECIMAL(38,0)), CAST(sum(opened) AS DECIMAL(38,0)), CAST(sum(closed) AS DECIMAL(38,0)),
       CAST(sum(moved) AS DECIMAL(38,0)), CAST(sum(changed) AS DECIMAL(38,0)), CAST(sum(feed_gap) AS DECIMAL(38,0)),
       CAST(sum(closing) AS DECIMAL(38,0))
FROM entries GROUP BY d, book, line
