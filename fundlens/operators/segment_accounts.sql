-- Segment line of every clean row (DuckDB).
SELECT c.book, c.process_dt, c.account_id, c.segment_code, l.funding_id AS segment_id
FROM ($classified_rows) c LEFT JOIN funding_lines l ON l.funding_code = c.segment_code
