-- Runs of calendar-consecutive red-band days (DuckDB).
WITH red AS (
  SELECT process_dt, ldr FROM ($treasury_kpis_daily) WHERE band = 'red'
),
g AS (SELECT *, process_dt - CAST(row_number() OVER (ORDER BY process_dt) AS INTEGER) AS island FROM red)
SELECT min(process_dt) AS first_dt, max(process_dt) AS last_dt,
       CAST(max(process_dt) - min(process_dt) + 1 AS INTEGER) AS days, max(ldr) AS max_ldr
FROM g GROUP BY island
