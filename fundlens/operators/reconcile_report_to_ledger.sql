-- Each published line beside the ledger (DuckDB).
WITH postings AS ($ledger_postings), classified AS ($classified_rows)
SELECT d.ledger_dt, l.funding_id, l.funding_code, s.balance AS published,
       CAST(x.amount AS DECIMAL(38,0)) AS ledger, coalesce(s.balance = x.amount, FALSE) AS ok
FROM (SELECT DISTINCT ledger_dt FROM postings) d
CROSS JOIN (SELECT * FROM funding_lines WHERE funding_id >= 1) l
LEFT JOIN ($published_summary) s ON s.process_dt = d.ledger_dt AND s.funding_id = l.funding_id
CROSS JOIN LATERAL (
  SELECT coalesce(sum(p.amount), 0) AS amount
  FROM postings p
  LEFT JOIN classified c ON c.book = p.book AND c.process_dt = p.ledger_dt AND c.account_id = p.account_id
  WHERE p.ledger_dt = d.ledger_dt
    AND CASE WHEN l.funding_level < 2 THEN p.book = CASE WHEN l.funding_code LIKE 'DP%' THEN 'deposit' ELSE 'loan' END
             WHEN substr(l.funding_code, 3, 2) = '01' THEN c.line_id = l.funding_id
             ELSE c.segment_code = l.funding_code END
) x
