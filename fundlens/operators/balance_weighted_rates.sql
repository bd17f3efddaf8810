-- Balance-weighted rates per bucket, segment and book per date (DuckDB).  Exact half-up:
-- sign(N) * sign(D) * ((2|N| + |D|) // 2|D|) on integer sums.
WITH c AS ($classified_rows),
tagged AS (
  SELECT process_dt, book, line_id AS funding_id, interest_rate, transfer_rate, balance FROM c
  UNION ALL
  SELECT process_dt, book, (SELECT funding_id FROM funding_lines l WHERE l.funding_code = c.segment_code),
         interest_rate, transfer_rate, balance FROM c
  UNION ALL
  SELECT process_dt, book,
         (SELECT funding_id FROM funding_lines WHERE funding_code = CASE WHEN c.book = 'deposit' THEN 'DP' ELSE 'LN' END),
         interest_rate, transfer_rate, balance FROM c
),
s AS (
  SELECT process_dt, book, funding_id,
    sum(CAST(interest_rate * 100 AS BIGINT)::HUGEINT * balance) FILTER (WHERE interest_rate IS NOT NULL AND balance IS NOT NULL) * 10000 AS n1,
    sum(balance::HUGEINT) FILTER (WHERE interest_rate IS NOT NULL AND balance IS NOT NULL) AS d1,
    sum(CAST(transfer_rate * 100 AS BIGINT)::HUGEINT * balance) FILTER (WHERE transfer_rate IS NOT NULL AND balance IS NOT NULL) * 10000 AS n2,
    sum(balance::HUGEINT) FILTER (WHERE transfer_rate IS NOT NULL AND balance IS NOT NULL) AS d2
  FROM tagged GROUP BY ALL
)
SELECT process_dt, book, CAST(funding_id AS INTEGER) AS funding_id,
  CASE WHEN d1 <> 0 THEN CAST(CAST(sign(n1) * sign(d1) * ((2 * abs(n1) + abs(d1)) // (2 * abs(d1))) AS DECIMAL(38,0))
                              * 0.000001::DECIMAL(7,6) AS DECIMAL(12,6)) END AS weighted_rate,
  CASE WHEN d2 <> 0 THEN CAST(CAST(sign(n2) * sign(d2) * ((2 * abs(n2) + abs(d2)) // (2 * abs(d2))) AS DECIMAL(38,0))
                              * 0.000001::DECIMAL(7,6) AS DECIMAL(12,6)) END AS weighted_transfer_rate
FROM s
