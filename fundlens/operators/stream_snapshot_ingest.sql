-- Clean rows after streaming every feed file (DuckDB).
SELECT * FROM ($clean_rows)
