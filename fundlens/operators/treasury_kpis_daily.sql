-- Headline KPIs per published date (DuckDB).
WITH v AS ($report_view),
s AS (
  SELECT process_dt,
         max(balance) FILTER (WHERE funding_code = 'DP') AS dp,
         max(balance) FILTER (WHERE funding_code = 'LN') AS ln,
         max(balance) FILTER (WHERE funding_code = 'DP01') AS dp01,
         max(balance) FILTER (WHERE funding_code = 'DP01001') AS casa,
         max(balance) FILTER (WHERE funding_code = 'DP01002') AS t1,
         max(balance) FILTER (WHERE funding_code = 'DP01003') AS t2,
         max(balance) FILTER (WHERE funding_code = 'DP01004') AS t3,
         max(interest_rate) FILTER (WHERE funding_code = 'DP') AS ir_dp,
         max(interest_rate) FILTER (WHERE funding_code = 'LN') AS ir_ln,
         max(vof_cof_rate) FILTER (WHERE funding_code = 'DP') AS tr_dp,
         max(vof_cof_rate) FILTER (WHERE funding_code = 'LN') AS tr_ln
  FROM v GROUP BY process_dt
)
SELECT process_dt,
       dp / 1e9 AS deposits_bn,
       ln / 1e9 AS loans_bn,
       CASE WHEN dp <> 0 THEN ln::DOUBLE / dp::DOUBLE END AS ldr,
       CASE WHEN dp IS NULL OR dp = 0 OR ln IS NULL THEN NULL
            WHEN ln::HUGEINT * 20 < dp::HUGEINT * 17 THEN 'green'
            WHEN ln::HUGEINT * 10 <= dp::HUGEINT * 9 THEN 'amber'
            ELSE 'red' END AS band,
       ir_dp::DOUBLE AS deposit_rate,
       ir_ln::DOUBLE AS loan_rate,
       CASE WHEN ir_dp IS NULL AND ir_ln IS NULL THEN NULL
            ELSE coalesce(ir_ln::DOUBLE, 0) - coalesce(ir_dp::DOUBLE, 0) END AS spread,
       (tr_dp - ir_dp)::DOUBLE AS deposit_margin,
       (tr_ln - ir_ln)::DOUBLE AS loan_margin,
       CASE WHEN dp01 <> 0 THEN casa::DOUBLE / dp01::DOUBLE END AS casa_share,
       CASE WHEN dp01 <> 0 THEN (coalesce(t1, 0) + coalesce(t2, 0) + coalesce(t3, 0))::DOUBLE / dp01::DOUBLE END AS short_share
FROM s
