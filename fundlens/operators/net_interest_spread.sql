-- net_interest_spread per published date (DuckDB).
SELECT process_dt, spread FROM ($treasury_kpis_daily)
