-- Rows without a valid line in each date's month-to-date window, per book (DuckDB).
WITH c AS ($classified_rows),
d AS (SELECT DISTINCT book, process_dt FROM c)
SELECT d.book, d.process_dt,
       (SELECT count(*) FROM c x
         WHERE x.book = d.book AND x.process_dt BETWEEN date_trunc('month', d.process_dt) AND d.process_dt
           AND (x.line_id = -1 OR x.line_id NOT IN (SELECT funding_id FROM funding_lines)))::BIGINT AS unclassified
FROM d
