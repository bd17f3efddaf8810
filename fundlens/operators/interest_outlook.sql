-- Interest of the next twelve months, added up day by day (DuckDB).
WITH c AS ($classified_rows),
today AS (SELECT max(process_dt) AS t FROM (SELECT process_dt FROM c GROUP BY 1 HAVING count(DISTINCT book) = 2)),
offers AS (
  SELECT book, funding_id, arg_max(new_rate, month) AS offer FROM ($new_business_rates)
  WHERE new_rate IS NOT NULL AND month <= (SELECT t FROM today) GROUP BY ALL
),
days AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', t) + INTERVAL 1 MONTH,
                                     date_trunc('month', t) + INTERVAL 13 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d
  FROM today
),
daily AS (
  SELECT date_trunc('month', d)::DATE AS month, c.book, c.line_id, d >= c.maturity_date AS matured,
         CASE WHEN interest_rate IS NULL THEN 0 ELSE coalesce(balance, 0) END::HUGEINT AS held,
         CAST(coalesce(interest_rate, 0) * 1000000 AS BIGINT) AS own, CAST(offer * 1000000 AS BIGINT) AS offer
  FROM c JOIN today ON c.process_dt = t CROSS JOIN days
  LEFT JOIN offers o ON o.book = c.book AND o.funding_id = c.line_id
),
sums AS (
  SELECT month, book, line_id, sum(held * own) AS u,
         sum(held * CASE WHEN matured THEN coalesce(offer, own) ELSE own END) AS r,
         sum(held * CASE WHEN matured THEN coalesce(offer, own) + 1000000 ELSE own END) AS s
  FROM daily GROUP BY ALL
)
SELECT month, book, CAST(line_id AS INTEGER) AS funding_id,
       CAST(sign(u) * ((2 * abs(u) + 365000000) // 730000000) AS DECIMAL(36,0)) * 0.01::DECIMAL(2,2) AS unchanged,
       CAST(sign(r) * ((2 * abs(r) + 365000000) // 730000000) AS DECIMAL(36,0)) * 0.01::DECIMAL(2,2) AS renewed,
       CAST(sign(s) * ((2 * abs(s) + 365000000) // 730000000) AS DECIMAL(36,0)) * 0.01::DECIMAL(2,2) AS shocked
FROM sums
