-- Balances by remaining days to maturity (DuckDB).
SELECT process_dt, book,
       CASE WHEN maturity_date IS NULL THEN 'no_maturity'
            WHEN maturity_date - process_dt <= 0 THEN 'due'
            WHEN maturity_date - process_dt <= 7 THEN '1-7'
            WHEN maturity_date - process_dt <= 30 THEN '8-30'
            WHEN maturity_date - process_dt <= 90 THEN '31-90'
            WHEN maturity_date - process_dt <= 180 THEN '91-180'
            WHEN maturity_date - process_dt <= 365 THEN '181-365'
            ELSE '>365' END AS band,
       sum(balance)::DECIMAL(38,0) AS balance, count(*) AS rows
FROM ($clean_rows) GROUP BY ALL
