-- The printed report of one date in report order (DuckDB).
SELECT l.sort_order, s.funding_code, l.funding_name,
       round(s.avg_balance_mtd, 0)::DECIMAL(20,0) AS avg_balance_mtd,
       s.balance,
       round(s.interest_rate, 2)::DECIMAL(12,2) AS interest_rate,
       round(s.vof_cof_rate, 2)::DECIMAL(12,2) AS vof_cof_rate,
       (round(s.vof_cof_rate, 2) - round(s.interest_rate, 2))::DECIMAL(12,2) AS margin,
       CASE WHEN s.acct_cnt <> 0 THEN s.process_dt END AS data_date
FROM ($daily_funding_summary) s JOIN funding_lines l USING (funding_id)
ORDER BY l.sort_order, s.funding_code
