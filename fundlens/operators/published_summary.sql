-- The summary of every valid date from the first to the last clean business date (DuckDB).
SELECT * FROM (
  WITH day_lines AS ($summary_lines),
  classified AS ($classified_rows),
  span AS (SELECT min(process_dt) AS d0, max(process_dt) AS d1 FROM classified),
  calendar AS (
    SELECT CAST(g.d AS DATE) AS process_dt
    FROM span, generate_series(span.d0, span.d1, INTERVAL 1 DAY) AS g(d)
  ),
  per_day AS (
    SELECT process_dt,
           count(*) FILTER (WHERE book = 'deposit') AS dp_rows,
           count(*) FILTER (WHERE book = 'loan') AS ln_rows,
           count(*) FILTER (WHERE line_id = -1 OR line_id NOT IN (SELECT funding_id FROM funding_lines)) AS unclassified
    FROM classified GROUP BY process_dt
  ),
  checks AS (
    SELECT c.process_dt,
           coalesce(p.dp_rows, 0) AS dp_rows, coalesce(p.ln_rows, 0) AS ln_rows,
           (SELECT coalesce(sum(q.unclassified), 0) FROM per_day q
             WHERE q.process_dt BETWEEN date_trunc('month', c.process_dt) AND c.process_dt) AS unclassified_mtd,
           (SELECT count(*) FROM day_lines x
             WHERE x.process_dt = c.process_dt AND (x.bal_n = 0 OR x.ir_n = 0 OR x.tr_n = 0)) AS null_lines
    FROM calendar c LEFT JOIN per_day p USING (process_dt)
  ),
  valid AS (
    SELECT process_dt FROM checks
    WHERE dp_rows > 0 AND ln_rows > 0 AND unclassified_mtd = 0 AND null_lines = 0
  ),
  running AS (
    SELECT x.*,
           sum(CASE WHEN bal_n > 0 THEN bal_sum END) OVER w AS s,
           count(CASE WHEN bal_n > 0 THEN 1 END) OVER w AS n
    FROM day_lines x
    WINDOW w AS (PARTITION BY funding_id, date_trunc('month', process_dt) ORDER BY process_dt
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ),
  measured AS (
    SELECT process_dt, funding_id,
           CAST(bal_sum AS BIGINT) AS balance,
           CAST(CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DECIMAL(38,0))
                * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS avg_balance_mtd,
           CAST(n_rows AS INTEGER) AS acct_cnt,
           CAST(CAST(sign(ir_sum) * ((2 * abs(ir_sum) * 10000 + ir_n) // (2 * ir_n)) AS DECIMAL(38,0))
                * 0.000001::DECIMAL(7,6) AS DECIMAL(12,6)) AS interest_rate,
           CAST(CAST(sign(tr_sum) * ((2 * abs(tr_sum) * 10000 + tr_n) // (2 * tr_n)) AS DECIMAL(38,0))
                * 0.000001::DECIMAL(7,6) AS DECIMAL(12,6)) AS vof_cof_rate
    FROM running
  )
  SELECT v.process_dt, l.funding_id, l.funding_code,
         coalesce(x.balance, 0)::BIGINT AS balance,
         coalesce(x.avg_balance_mtd, 0)::DECIMAL(20,2) AS avg_balance_mtd,
         coalesce(x.acct_cnt, 0)::INTEGER AS acct_cnt,
         coalesce(x.interest_rate, 0)::DECIMAL(12,6) AS interest_rate,
         coalesce(x.vof_cof_rate, 0)::DECIMAL(12,6) AS vof_cof_rate,
         coalesce(x.vof_cof_rate - x.interest_rate, 0)::DECIMAL(12,6) AS margin
  FROM valid v
  CROSS JOIN funding_lines l
  LEFT JOIN measured x ON x.process_dt = v.process_dt AND x.funding_id = l.funding_id
  WHERE l.funding_id >= 1
)
