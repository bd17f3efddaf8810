-- The summary of one report date (DuckDB), $report_date.  Means are exact
-- half-up: sign(S) * ((2|S| * 10^p + n) // 2n) on integer sums.
WITH day_lines AS ($summary_lines),
d AS (SELECT $report_date AS report_date),
today AS (
  SELECT x.* FROM day_lines x, d WHERE x.process_dt = d.report_date
),
mtd AS (
  SELECT x.funding_id,
         sum(x.bal_sum) FILTER (WHERE x.bal_n > 0) AS s,
         count(*) FILTER (WHERE x.bal_n > 0) AS n
  FROM day_lines x, d
  WHERE x.process_dt BETWEEN date_trunc('month', d.report_date) AND d.report_date
  GROUP BY x.funding_id
),
books AS (
  SELECT
    (SELECT count(*) FROM ($clean_rows) c, d WHERE c.book = 'deposit' AND c.process_dt = d.report_date) AS dp_rows,
    (SELECT count(*) FROM ($clean_rows) c, d WHERE c.book = 'loan' AND c.process_dt = d.report_date) AS ln_rows,
    (SELECT count(*) FROM today WHERE bal_n = 0 OR ir_n = 0 OR tr_n = 0) AS null_lines
),
measured AS (
  SELECT t.funding_id,
         CAST(t.bal_sum AS BIGINT) AS balance,
         CAST(CAST(sign(m.s) * ((2 * abs(m.s) * 100 + m.n) // (2 * m.n)) AS DECIMAL(38,0))
              * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS avg_balance_mtd,
         CAST(t.n_rows AS INTEGER) AS acct_cnt,
         CAST(CAST(sign(t.ir_sum) * ((2 * abs(t.ir_sum) * 10000 + t.ir_n) // (2 * t.ir_n)) AS DECIMAL(38,0))
              * 0.000001::DECIMAL(7,6) AS DECIMAL(12,6)) AS interest_rate,
         CAST(CAST(sign(t.tr_sum) * ((2 * abs(t.tr_sum) * 10000 + t.tr_n) // (2 * t.tr_n)) AS DECIMAL(38,0))
              * 0.000001::DECIMAL(7,6) AS DECIMAL(12,6)) AS vof_cof_rate
  FROM today t JOIN mtd m USING (funding_id)
)
SELECT d.report_date AS process_dt, l.funding_id, l.funding_code,
       coalesce(x.balance, 0)::BIGINT AS balance,
       coalesce(x.avg_balance_mtd, 0)::DECIMAL(20,2) AS avg_balance_mtd,
       coalesce(x.acct_cnt, 0)::INTEGER AS acct_cnt,
       coalesce(x.interest_rate, 0)::DECIMAL(12,6) AS interest_rate,
       coalesce(x.vof_cof_rate, 0)::DECIMAL(12,6) AS vof_cof_rate,
       coalesce(x.vof_cof_rate - x.interest_rate, 0)::DECIMAL(12,6) AS margin
FROM funding_lines l
CROSS JOIN d
CROSS JOIN books b
LEFT JOIN measured x ON x.funding_id = l.funding_id
WHERE l.funding_id >= 1 AND b.dp_rows > 0 AND b.ln_rows > 0 AND b.null_lines = 0
