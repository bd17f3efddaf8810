-- Clean rows of each book on every calendar date (DuckDB).
WITH c AS ($clean_rows),
cal AS (
  SELECT CAST(g.d AS DATE) AS process_dt
  FROM (SELECT min(process_dt) AS d0, max(process_dt) AS d1 FROM c) s,
       generate_series(s.d0, s.d1, INTERVAL 1 DAY) AS g(d)
),
n AS (
  SELECT process_dt, count(*) FILTER (WHERE book = 'deposit') AS dp, count(*) FILTER (WHERE book = 'loan') AS ln
  FROM c GROUP BY process_dt
)
SELECT cal.process_dt, coalesce(dp, 0)::BIGINT AS deposit_rows, coalesce(ln, 0)::BIGINT AS loan_rows,
       CASE WHEN coalesce(dp, 0) > 0 AND coalesce(ln, 0) > 0 THEN 'ok'
            WHEN coalesce(dp, 0) = 0 AND coalesce(ln, 0) = 0 THEN 'no_input'
            WHEN coalesce(dp, 0) = 0 THEN 'no_deposits' ELSE 'no_loans' END AS status
FROM cal LEFT JOIN n USING (process_dt)
