-- loan_to_deposit per published date (DuckDB).
SELECT process_dt, ldr FROM ($treasury_kpis_daily)
