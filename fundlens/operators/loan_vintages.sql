-- Loans ever overdue by opening month and age (DuckDB).
WITH r AS (SELECT * FROM ($clean_rows) WHERE book = 'loan'),
span AS (SELECT min(process_dt) AS a, max(process_dt) AS b FROM r),
loans AS (SELECT * FROM r QUALIFY process_dt = min(process_dt) OVER (PARTITION BY account_id)),
grid AS (
  SELECT date_trunc('month', open_date)::DATE AS cohort, coalesce(balance, 0) AS balance, account_id,
         unnest(range(0, CAST(date_diff('month', date_trunc('month', open_date), date_trunc('month', b)) AS BIGINT) + 1)) AS age
  FROM loans, span WHERE open_date >= a
),
judged AS (
  SELECT g.*, EXISTS (SELECT 1 FROM r WHERE r.account_id = g.account_id AND day_past_due > 0
                      AND process_dt < g.cohort + to_months(CAST(g.age + 1 AS INTEGER))) AS overdue
  FROM grid g
)
SELECT cohort, CAST(age AS INTEGER) AS age, count(*) AS loans, CAST(sum(balance) AS DECIMAL(38,0)) AS opened_balance,
       count(*) FILTER (WHERE overdue) AS overdue_loans,
       CAST(coalesce(sum(balance) FILTER (WHERE overdue), 0) AS DECIMAL(38,0)) AS overdue_balance
FROM judged GROUP BY cohort, age
