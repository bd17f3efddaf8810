-- Daily book sizes and spread over the whole history (DuckDB).
SELECT process_dt, deposits_bn, loans_bn, spread FROM ($treasury_kpis_daily) ORDER BY process_dt
