-- The reporting view over the published summary (DuckDB).
SELECT s.process_dt, s.funding_id, s.funding_code,
       repeat('   ', greatest(l.funding_level, 0)) || l.funding_name AS funding_name,
       l.funding_level, l.sort_order, s.avg_balance_mtd, s.balance, s.acct_cnt,
       round(s.interest_rate, 2)::DECIMAL(12,2) AS interest_rate,
       round(s.vof_cof_rate, 2)::DECIMAL(12,2) AS vof_cof_rate,
       (round(s.vof_cof_rate, 2) - round(s.interest_rate, 2))::DECIMAL(12,2) AS margin
FROM ($published_summary) s JOIN funding_lines l USING (funding_id)
