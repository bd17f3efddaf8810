-- Month-to-date average balance of every tenor, segment and book line per calendar date (DuckDB).
WITH c AS ($classified_rows),
tagged AS (
  SELECT process_dt, line_id AS funding_id, balance FROM c
  UNION ALL
  SELECT process_dt, (SELECT funding_id FROM funding_lines l WHERE l.funding_code = c.segment_code), balance FROM c
  UNION ALL
  SELECT process_dt,
         (SELECT funding_id FROM funding_lines WHERE funding_code = CASE WHEN c.book = 'deposit' THEN 'DP' ELSE 'LN' END),
         balance FROM c
),
daily AS (
  SELECT process_dt, funding_id, sum(balance)::HUGEINT AS total
  FROM tagged GROUP BY ALL HAVING count(balance) > 0
),
last_dt AS (SELECT max(process_dt) AS d FROM c),
starts AS (
  SELECT funding_id, date_trunc('month', process_dt) AS month, min(process_dt) AS first_dt FROM daily GROUP BY ALL
),
spine AS (
  SELECT s.funding_id, CAST(g.d AS DATE) AS process_dt
  FROM starts s, last_dt,
       generate_series(s.first_dt, least(last_day(s.month), last_dt.d), INTERVAL 1 DAY) AS g(d)
),
agg AS (
  SELECT sp.process_dt, sp.funding_id, sum(dl.total) AS s, count(dl.total) AS n
  FROM spine sp JOIN daily dl
    ON dl.funding_id = sp.funding_id
   AND dl.process_dt BETWEEN date_trunc('month', sp.process_dt) AND sp.process_dt
  GROUP BY ALL
)
SELECT process_dt, CAST(funding_id AS INTEGER) AS funding_id,
       CAST(CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS avg_balance_mtd,
       CAST(n AS INTEGER) AS days
FROM agg
