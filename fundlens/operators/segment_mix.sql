-- Business versus Individual share of each book per date (DuckDB).
WITH k AS (
  SELECT process_dt, balance,
         CASE WHEN funding_code LIKE 'DP%' THEN 'deposits' ELSE 'loans' END AS book,
         CASE WHEN funding_code IN ('DP02001', 'LN02001') THEN 'Business' ELSE 'Individual' END AS segment
  FROM ($report_view)
  WHERE funding_code IN ('DP02001', 'DP02002', 'LN02001', 'LN02002')
)
SELECT process_dt, book, segment, balance,
       CASE WHEN sum(balance) OVER (PARTITION BY process_dt, book) <> 0
            THEN balance::DOUBLE / (sum(balance) OVER (PARTITION BY process_dt, book))::DOUBLE END AS share
FROM k
