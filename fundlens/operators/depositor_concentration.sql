-- Top 20 depositors per date (DuckDB).
WITH c AS (SELECT * FROM ($clean_rows) WHERE book = 'deposit'),
p AS (SELECT process_dt, customer_id, sum(balance)::HUGEINT AS bal FROM c GROUP BY ALL),
b AS (SELECT process_dt, sum(balance)::HUGEINT AS total FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY process_dt ORDER BY bal DESC NULLS LAST, customer_id) AS rk FROM p)
SELECT r.process_dt, CAST(rk AS INTEGER) AS rank, customer_id, CAST(bal AS BIGINT) AS balance,
       CASE WHEN total <> 0 THEN bal::DOUBLE / total::DOUBLE END AS share
FROM r JOIN b USING (process_dt) WHERE rk <= 20
