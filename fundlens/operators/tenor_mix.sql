-- Tenor mix of each book per date (DuckDB).
WITH k AS (
  SELECT process_dt, funding_code, balance, funding_name,
         CASE WHEN trim(funding_code) LIKE 'DP%' THEN 'deposits' ELSE 'loans' END AS book
  FROM ($report_view)
  WHERE funding_level = 2 AND substr(funding_code, 3, 2) = '01'
    AND funding_code NOT IN ('LN01009', 'LN010010', 'LN010011', 'LN010012', 'LN010013')
    AND balance > 0
),
t AS (SELECT k.*, sum(balance) OVER (PARTITION BY process_dt, book)::HUGEINT AS total FROM k)
SELECT process_dt, book, funding_code,
       regexp_replace(ltrim(funding_name), '^[A-Za-z]\. ', '') AS label,
       balance,
       CAST((200 * balance::HUGEINT + total) // (2 * total) AS INTEGER) AS pct
FROM t
