-- Day measures of every report line with rows, per date (DuckDB).  A row
-- counts in the tenor leaf carrying its line id, the segment leaf with its
-- segment code and every section and group of its book.
SELECT m.process_dt, l.funding_id,
       count(*) AS n_rows,
       sum(m.balance)::HUGEINT AS bal_sum, count(m.balance) AS bal_n,
       sum(CAST(m.interest_rate * 100 AS BIGINT))::HUGEINT AS ir_sum, count(m.interest_rate) AS ir_n,
       sum(CAST(m.transfer_rate * 100 AS BIGINT))::HUGEINT AS tr_sum, count(m.transfer_rate) AS tr_n
FROM ($classified_rows) m
JOIN funding_lines l
  ON (l.funding_level = 2 AND substr(l.funding_code, 3, 2) = '01' AND l.funding_id = m.line_id)
  OR (l.funding_level = 2 AND substr(l.funding_code, 3, 2) = '02' AND l.funding_code = m.segment_code)
  OR (l.funding_level IN (0, 1)
      AND (CASE WHEN trim(l.funding_code) LIKE 'DP%' THEN 'deposit' ELSE 'loan' END) = m.book)
GROUP BY m.process_dt, l.funding_id
