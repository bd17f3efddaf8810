-- The line dimension with the unknown member added when absent (DuckDB).
SELECT * FROM funding_lines
UNION ALL
SELECT -1, 'UNKNOWN', 'Not yet classified', NULL, -1, -1,
       (SELECT min(rec_created_dt) FROM funding_lines), (SELECT min(rec_created_dt) FROM funding_lines)
WHERE NOT EXISTS (SELECT 1 FROM funding_lines WHERE funding_id = -1)
