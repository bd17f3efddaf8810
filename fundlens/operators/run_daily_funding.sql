-- The published rows of the replayed run's date (DuckDB).
SELECT * FROM ($daily_funding_summary)
