-- Rates of newly opened accounts beside the stock's rate (DuckDB).
WITH c AS ($classified_rows),
firsts AS (SELECT * FROM c QUALIFY process_dt = min(process_dt) OVER (PARTITION BY book, account_id)),
opened AS (
  SELECT date_trunc('month', process_dt)::DATE AS month, book, line_id AS funding_id, count(*) AS accounts,
         CAST(coalesce(sum(balance), 0) AS DECIMAL(38,0)) AS balance,
         sum(CAST(interest_rate * 100 AS BIGINT)::HUGEINT * balance) * 10000 AS n,
         sum(balance::HUGEINT) FILTER (WHERE interest_rate IS NOT NULL) AS d
  FROM firsts WHERE date_trunc('month', open_date) = date_trunc('month', process_dt) GROUP BY ALL
),
ends AS (SELECT book, max(process_dt) AS process_dt FROM c GROUP BY book, date_trunc('month', process_dt)),
stock AS (SELECT s.* FROM ($balance_weighted_rates) s JOIN ends USING (book, process_dt))
SELECT o.month, o.book, CAST(o.funding_id AS INTEGER) AS funding_id, o.accounts, o.balance,
       CASE WHEN d <> 0 THEN CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0))
                                  * 0.000001::DECIMAL(7,6) AS DECIMAL(12,6)) END AS new_rate,
       s.weighted_rate AS stock_rate
FROM opened o LEFT JOIN stock s
  ON s.book = o.book AND s.funding_id = o.funding_id AND date_trunc('month', s.process_dt) = o.month
