-- Postings of both ledgers (DuckDB).
SELECT 'deposit' AS book, * FROM deposit_ledger UNION ALL SELECT 'loan', * FROM loan_ledger
