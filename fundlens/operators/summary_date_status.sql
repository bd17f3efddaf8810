-- Check outcome of every calendar date between the first and last clean business date (DuckDB).
WITH day_lines AS ($summary_lines),
classified AS ($classified_rows),
span AS (SELECT min(process_dt) AS d0, max(process_dt) AS d1 FROM classified),
calendar AS (
  SELECT CAST(g.d AS DATE) AS process_dt FROM span, generate_series(span.d0, span.d1, INTERVAL 1 DAY) AS g(d)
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
         coalesce(p.dp_rows, 0)::BIGINT AS deposit_rows, coalesce(p.ln_rows, 0)::BIGINT AS loan_rows,
         (SELECT coalesce(sum(q.unclassified), 0) FROM per_day q
           WHERE q.process_dt BETWEEN date_trunc('month', c.process_dt) AND c.process_dt)::BIGINT AS unclassified_rows,
         (SELECT count(*) FROM day_lines x
           WHERE x.process_dt = c.process_dt AND (x.bal_n = 0 OR x.ir_n = 0 OR x.tr_n = 0))::BIGINT AS null_measure_lines
  FROM calendar c LEFT JOIN per_day p USING (process_dt)
)
SELECT *,
       CASE WHEN deposit_rows = 0 AND loan_rows = 0 THEN 'no_input'
            WHEN deposit_rows = 0 THEN 'no_deposits'
            WHEN loan_rows = 0 THEN 'no_loans'
            WHEN unclassified_rows > 0 THEN 'unclassified_rows'
            WHEN null_measure_lines > 0 THEN 'null_measure' END AS reason
FROM checks
