-- Funding gap per remaining-maturity band and date, cumulated in maturity order (DuckDB).
WITH l AS ($maturity_ladder),
b AS (
  SELECT process_dt, band,
         coalesce(sum(balance) FILTER (WHERE book = 'deposit'), 0)::DECIMAL(38,0) AS deposits,
         coalesce(sum(balance) FILTER (WHERE book = 'loan'), 0)::DECIMAL(38,0) AS loans
  FROM l GROUP BY ALL
)
SELECT process_dt, band, deposits, loans, (deposits - loans)::DECIMAL(38,0) AS gap,
       sum(deposits - loans) OVER (PARTITION BY process_dt ORDER BY
           list_position(['due', '1-7', '8-30', '31-90', '91-180', '181-365', '>365', 'no_maturity'], band)
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,0) AS cumulative_gap
FROM b
