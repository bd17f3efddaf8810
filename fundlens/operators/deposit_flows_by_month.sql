-- New and run-off accounts per book and month (DuckDB).
WITH c AS ($clean_rows),
span AS (SELECT min(process_dt) AS d0, max(process_dt) AS d1 FROM c),
life AS (
  SELECT book, account_id, min(process_dt) AS first_dt, max(process_dt) AS last_dt,
         arg_min_null(balance, process_dt) AS first_bal, arg_max_null(balance, process_dt) AS last_bal
  FROM c GROUP BY book, account_id
),
months AS (SELECT DISTINCT book, CAST(date_trunc('month', process_dt) AS DATE) AS month FROM c),
o AS (SELECT book, CAST(date_trunc('month', first_dt) AS DATE) AS month, count(*) AS n, sum(first_bal) AS b
      FROM life, span WHERE first_dt <> span.d0 GROUP BY ALL),
x AS (SELECT book, CAST(date_trunc('month', last_dt) AS DATE) AS month, count(*) AS n, sum(last_bal) AS b
      FROM life, span WHERE last_dt <> span.d1 GROUP BY ALL)
SELECT m.book, m.month, coalesce(o.n, 0)::BIGINT AS opened, coalesce(o.b, 0)::DECIMAL(38,0) AS opened_balance,
       coalesce(x.n, 0)::BIGINT AS closed, coalesce(x.b, 0)::DECIMAL(38,0) AS closed_balance
FROM months m LEFT JOIN o USING (book, month) LEFT JOIN x USING (book, month)
