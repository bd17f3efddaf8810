-- ldr_band per published date (DuckDB).
SELECT process_dt, ldr, band FROM ($treasury_kpis_daily)
