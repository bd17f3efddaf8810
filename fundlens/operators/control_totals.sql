-- Control totals per book and calendar date (DuckDB).
WITH c AS ($clean_rows),
cal AS (
  SELECT CAST(g.d AS DATE) AS process_dt
  FROM (SELECT min(process_dt) AS d0, max(process_dt) AS d1 FROM c) s,
       generate_series(s.d0, s.d1, INTERVAL 1 DAY) AS g(d)
),
grid AS (SELECT process_dt, b.book FROM cal, (VALUES ('deposit'), ('loan')) b(book)),
t AS (
  SELECT process_dt, book, count(*) AS n, sum(balance)::DECIMAL(38,0) AS bal,
         sum(CAST(interest_rate * 100 AS BIGINT))::HUGEINT AS s, count(interest_rate) AS k
  FROM c GROUP BY process_dt, book
)
SELECT grid.process_dt, grid.book, coalesce(t.n, 0)::BIGINT AS rows, t.bal AS balance,
       CAST(CAST(sign(t.s) * ((2 * abs(t.s) + t.k) // (2 * t.k)) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(8,2)) AS mean_rate
FROM grid LEFT JOIN t USING (process_dt, book)
