-- Outcome of the deposits maturing in each month (DuckDB).
WITH rows_ AS (SELECT * FROM ($classified_rows) WHERE book = 'deposit'),
described AS (SELECT * FROM rows_ QUALIFY process_dt = max(process_dt) OVER (PARTITION BY account_id)),
judged AS (
  SELECT date_trunc('month', maturity_date)::DATE AS month, rule_code AS funding_code, coalesce(balance, 0) AS balance,
         CASE WHEN close_date < maturity_date THEN 'early'
              WHEN EXISTS (SELECT 1 FROM described o WHERE o.customer_id = a.customer_id AND o.account_id <> a.account_id
                                                       AND o.open_date = a.maturity_date) THEN 'renewed'
              ELSE 'paid_out' END AS outcome
  FROM described a
  WHERE maturity_date BETWEEN (SELECT min(process_dt) FROM rows_) AND (SELECT max(process_dt) FROM rows_)
)
SELECT month, funding_code, count(*) AS accounts,
       CAST(coalesce(sum(balance) FILTER (WHERE outcome = 'early'), 0) AS DECIMAL(38,0)) AS early,
       CAST(coalesce(sum(balance) FILTER (WHERE outcome = 'renewed'), 0) AS DECIMAL(38,0)) AS renewed,
       CAST(coalesce(sum(balance) FILTER (WHERE outcome = 'paid_out'), 0) AS DECIMAL(38,0)) AS paid_out
FROM judged GROUP BY month, funding_code
