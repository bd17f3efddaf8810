-- The published summary of all valid business dates (DuckDB).
SELECT * FROM ($published_summary)
