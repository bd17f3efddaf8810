-- Accounts whose snapshot and ledger disagree (DuckDB).
WITH postings AS ($ledger_postings),
closing AS (SELECT DISTINCT book, ledger_dt FROM postings),
per_account AS (
  SELECT book, ledger_dt, account_id, sum(amount) AS ledger_balance FROM postings WHERE account_id IS NOT NULL GROUP BY ALL
),
snapshots AS (
  SELECT c.book, c.process_dt AS ledger_dt, c.account_id, c.balance
  FROM ($clean_rows) c SEMI JOIN closing ON closing.book = c.book AND closing.ledger_dt = c.process_dt
)
SELECT ledger_dt, book, account_id,
       CASE WHEN s.rowid_ IS NULL THEN 'no_clean_row' WHEN p.rowid_ IS NULL THEN 'no_posting' ELSE 'amount' END AS kind,
       balance AS snapshot_balance, CAST(ledger_balance AS DECIMAL(38,0)) AS ledger_balance,
       CAST(coalesce(balance, 0) - coalesce(ledger_balance, 0) AS DECIMAL(38,0)) AS difference
FROM (SELECT *, 1 AS rowid_ FROM snapshots) s
FULL JOIN (SELECT *, 1 AS rowid_ FROM per_account) p USING (book, ledger_dt, account_id)
WHERE s.rowid_ IS NULL OR p.rowid_ IS NULL OR coalesce(balance, 0) <> coalesce(ledger_balance, 0)
UNION ALL
SELECT ledger_dt, book, NULL, 'no_account', NULL, CAST(sum(amount) AS DECIMAL(38,0)), CAST(-coalesce(sum(amount), 0) AS DECIMAL(38,0))
FROM postings WHERE account_id IS NULL GROUP BY ledger_dt, book
