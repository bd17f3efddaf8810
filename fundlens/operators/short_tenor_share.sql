-- short_tenor_share per published date (DuckDB).
SELECT process_dt, short_share FROM ($treasury_kpis_daily)
