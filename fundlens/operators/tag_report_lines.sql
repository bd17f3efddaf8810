-- Side and tenor-leaf flag of every report line (DuckDB).
SELECT funding_id, funding_code,
       CASE WHEN left(trim(funding_code), 2) = 'DP' THEN 'deposits' ELSE 'loans' END AS side,
       CASE WHEN funding_level = 2 AND substr(funding_code, 3, 2) = '01' THEN 1 ELSE 0 END AS is_tenor_leaf
FROM funding_lines
