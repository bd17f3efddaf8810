-- The published reporting view (DuckDB).
SELECT * FROM ($report_view)
