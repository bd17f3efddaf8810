-- Rows of the range after a restart equal the full backfill (DuckDB).
SELECT * FROM ($published_summary)
