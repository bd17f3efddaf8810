-- Clean rows of both books (DuckDB).
SELECT * FROM ($clean_rows)
