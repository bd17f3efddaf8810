-- Rows whose preset line differs from the rule's line (DuckDB).
SELECT c.book, c.process_dt, c.account_id, c.funding_id AS preset_id, p.funding_code AS preset_code, c.rule_code
FROM ($classified_rows) c
LEFT JOIN funding_lines r ON r.funding_code = c.rule_code
LEFT JOIN funding_lines p ON p.funding_id = c.funding_id
WHERE c.funding_id <> -1 AND c.funding_id IS DISTINCT FROM r.funding_id
