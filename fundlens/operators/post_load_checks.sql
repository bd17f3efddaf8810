-- Profile of each raw feed (DuckDB).
WITH r AS ($raw_rows),
dups AS (
  SELECT book, count(*) AS k FROM (
    SELECT book, process_dt, account_id FROM r WHERE account_id IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1) GROUP BY book
)
SELECT r.book, count(*) AS row_count, CAST(count(DISTINCT process_dt) AS INTEGER) AS distinct_days,
       min(process_dt) AS first_date, max(process_dt) AS last_date,
       CAST(max(process_dt) - min(process_dt) + 1 - count(DISTINCT process_dt) AS INTEGER) AS missing_days,
       coalesce(max(dups.k), 0)::BIGINT AS duplicate_keys,
       count(*) FILTER (WHERE account_id IS NULL) AS null_account_id,
       count(*) FILTER (WHERE interest_rate IS NULL) AS null_interest_rate,
       count(*) FILTER (WHERE transfer_rate IS NULL) AS null_transfer_rate,
       count(*) FILTER (WHERE balance IS NULL) AS null_balance,
       count(*) FILTER (WHERE maturity_date IS NULL) AS null_maturity_date
FROM r LEFT JOIN dups USING (book)
GROUP BY r.book
