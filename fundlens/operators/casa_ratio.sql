-- casa_ratio per published date (DuckDB).
SELECT process_dt, casa_share FROM ($treasury_kpis_daily)
