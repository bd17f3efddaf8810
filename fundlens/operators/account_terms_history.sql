-- Runs of an account's rows with equal terms (DuckDB).
WITH r AS (
  SELECT *, struct_pack(a := account_type, b := customer_id, c := customer_type, d := interest_rate, e := transfer_rate,
                        f := open_date, g := maturity_date, h := close_date, i := funding_id) AS terms
  FROM ($clean_rows)
),
marked AS (
  SELECT *, CASE WHEN terms IS DISTINCT FROM lag(terms) OVER w THEN 1 ELSE 0 END AS changed
  FROM r WINDOW w AS (PARTITION BY book, account_id ORDER BY process_dt)
),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY book, account_id ORDER BY process_dt) AS period FROM marked)
SELECT book, account_id, min(process_dt) AS valid_from, max(process_dt) AS valid_to, count(*) AS snapshots,
       first(account_type), first(customer_id), first(customer_type), first(interest_rate), first(transfer_rate),
       first(open_date), first(maturity_date), first(close_date), first(funding_id)
FROM numbered GROUP BY book, account_id, period
