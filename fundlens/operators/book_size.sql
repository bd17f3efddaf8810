-- book_size per published date (DuckDB).
SELECT process_dt, deposits_bn, loans_bn FROM ($treasury_kpis_daily)
