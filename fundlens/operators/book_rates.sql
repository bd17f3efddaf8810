-- book_rates per published date (DuckDB).
SELECT process_dt, deposit_rate, loan_rate FROM ($treasury_kpis_daily)
