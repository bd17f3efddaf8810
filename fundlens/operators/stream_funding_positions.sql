-- Tenor, segment and book positions on the final clean rows (DuckDB).
SELECT * FROM ($tenor_positions) UNION ALL SELECT * FROM ($segment_positions) UNION ALL SELECT * FROM ($book_totals)
