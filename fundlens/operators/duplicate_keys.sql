-- Keys delivered more than once (DuckDB).
WITH r AS (SELECT * FROM ($raw_rows) WHERE account_id IS NOT NULL),
v AS (SELECT book, process_dt, account_id, count(*) AS versions FROM (SELECT DISTINCT * FROM r) GROUP BY ALL)
SELECT r.book, r.process_dt, r.account_id, count(*) AS rows, max(v.versions)::BIGINT AS versions,
       max(r.extract_ts) AS latest_extract
FROM r JOIN v USING (book, process_dt, account_id)
GROUP BY r.book, r.process_dt, r.account_id HAVING count(*) > 1
