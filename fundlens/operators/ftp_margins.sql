-- ftp_margins per published date (DuckDB).
SELECT process_dt, deposit_margin, loan_margin FROM ($treasury_kpis_daily)
