-- Interest and transfer income accrued day by day (DuckDB).
SELECT month, book, funding_id, account_days, interest, transfer, transfer - interest AS margin
FROM (
  SELECT month, book, funding_id, account_days,
         CAST(sign(i) * ((2 * abs(i) + 36500) // 73000) AS DECIMAL(35,0)) * 0.01::DECIMAL(3,2) AS interest,
         CAST(sign(t) * ((2 * abs(t) + 36500) // 73000) AS DECIMAL(35,0)) * 0.01::DECIMAL(3,2) AS transfer
  FROM (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month, book, line_id AS funding_id, count(*) AS account_days,
           coalesce(sum(balance::HUGEINT * CAST(interest_rate * 100 AS BIGINT)), 0)::HUGEINT AS i,
           coalesce(sum(balance::HUGEINT * CAST(transfer_rate * 100 AS BIGINT)), 0)::HUGEINT AS t
    FROM ($account_days) GROUP BY ALL
  ) sums
) money
