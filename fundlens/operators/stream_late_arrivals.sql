-- Raw and late rows and greatest lateness per book and date (DuckDB).
WITH r AS (SELECT book, process_dt, epoch_us(extract_ts) - epoch_us(CAST(process_dt + 1 AS TIMESTAMP)) AS late_us
           FROM ($raw_rows))
SELECT book, process_dt, count(*) AS raw_rows, count(*) FILTER (WHERE late_us > 86400000000) AS late_rows,
       max(late_us) / 3600000000.0 AS max_lateness_hours
FROM r GROUP BY book, process_dt
