-- Raw rows breaking each constraint, per book (DuckDB).
WITH r AS ($raw_rows),
per_row AS (
  SELECT book,
    count(*) FILTER (WHERE account_id IS NULL) AS null_account_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
    count(*) FILTER (WHERE funding_id IS NULL) AS null_funding_id,
    count(*) FILTER (WHERE funding_id IS NOT NULL AND funding_id NOT IN (SELECT funding_id FROM funding_lines)) AS unknown_funding_id,
    count(*) FILTER (WHERE length(account_type) > 50) AS long_account_type,
    count(*) FILTER (WHERE length(customer_type) > 50) AS long_customer_type,
    count(*) FILTER (WHERE book = 'loan' AND day_past_due IS NULL) AS null_day_past_due
  FROM r GROUP BY book
),
copies AS (
  SELECT book, process_dt, account_id, count(*) AS n FROM r WHERE account_id IS NOT NULL GROUP BY ALL
),
vers AS (
  SELECT *, count(*) OVER (PARTITION BY book, process_dt, account_id) AS kv
  FROM (SELECT r.*, count(*) AS n FROM r GROUP BY ALL)
),
rep AS (
  SELECT book, sum(n - 1) AS repeated_row, sum(CASE WHEN kv > 1 AND account_id IS NOT NULL THEN n ELSE 0 END) AS repeated_key
  FROM vers GROUP BY book
),
books AS (SELECT * FROM (VALUES ('deposit'), ('loan')) b(book)),
wide AS (SELECT * FROM books LEFT JOIN per_row USING (book) LEFT JOIN rep USING (book))
SELECT book, rule, coalesce(violations, 0)::BIGINT AS violations FROM (
  UNPIVOT (SELECT book,
                  coalesce(null_account_id, 0) AS null_account_id, coalesce(null_customer_id, 0) AS null_customer_id,
                  coalesce(null_funding_id, 0) AS null_funding_id, coalesce(unknown_funding_id, 0) AS unknown_funding_id,
                  coalesce(long_account_type, 0) AS long_account_type, coalesce(long_customer_type, 0) AS long_customer_type,
                  coalesce(null_day_past_due, 0) AS null_day_past_due,
                  coalesce(repeated_row, 0) AS repeated_row, coalesce(repeated_key, 0) AS repeated_key
           FROM wide)
  ON COLUMNS(* EXCLUDE (book)) INTO NAME rule VALUE violations
)
WHERE book = 'loan' OR rule <> 'null_day_past_due'
