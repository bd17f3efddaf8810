-- Deposits, loans and net position per customer and date (DuckDB).
SELECT process_dt, customer_id,
       coalesce(sum(balance) FILTER (WHERE book = 'deposit'), 0)::DECIMAL(38,0) AS deposits,
       coalesce(sum(balance) FILTER (WHERE book = 'loan'), 0)::DECIMAL(38,0) AS loans,
       (coalesce(sum(balance) FILTER (WHERE book = 'deposit'), 0)
        - coalesce(sum(balance) FILTER (WHERE book = 'loan'), 0))::DECIMAL(38,0) AS net,
       count(*) AS accounts
FROM ($clean_rows) GROUP BY process_dt, customer_id
