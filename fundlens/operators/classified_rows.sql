-- Clean rows with their rule bucket code, segment code and resolved line (DuckDB).
SELECT c.*,
       CASE WHEN c.funding_id <> -1 THEN c.funding_id ELSE coalesce(l.funding_id, -1) END AS line_id
FROM (
  SELECT r.*,
    CASE WHEN book = 'deposit' THEN
      CASE WHEN maturity_date IS NULL THEN 'DP01001'
           WHEN maturity_date - open_date BETWEEN 1 AND 24 THEN 'DP01002'
           WHEN maturity_date - open_date BETWEEN 25 AND 165 THEN 'DP01003'
           WHEN maturity_date - open_date BETWEEN 166 AND 195 THEN 'DP01004'
           WHEN maturity_date - open_date BETWEEN 196 AND 225 THEN 'DP01005'
           WHEN maturity_date - open_date BETWEEN 226 AND 345 THEN 'DP01006'
           WHEN maturity_date - open_date BETWEEN 346 AND 375 THEN 'DP01007'
           WHEN maturity_date - open_date BETWEEN 376 AND 405 THEN 'DP01008'
           WHEN maturity_date - open_date BETWEEN 406 AND 705 THEN 'DP01009'
           ELSE 'DP010010' END
    ELSE
      CASE WHEN day_past_due > 0 THEN 'LN01001'
           WHEN account_type = 'CV CCSTK' THEN 'LN01002'
           WHEN account_type = 'CV VND LS USD' THEN 'LN01003'
           WHEN maturity_date - open_date <= 365 THEN 'LN01004'
           WHEN maturity_date - open_date <= 1825 THEN 'LN01005'
           WHEN maturity_date - open_date <= 3650 THEN 'LN01006'
           WHEN maturity_date - open_date <= 5475 THEN 'LN01007'
           ELSE 'LN01008' END
    END AS rule_code,
    CASE WHEN book = 'deposit' THEN
      CASE WHEN account_type = 'Business' THEN 'DP02001' ELSE 'DP02002' END
    ELSE
      CASE WHEN customer_type = 'Business' THEN 'LN02001' ELSE 'LN02002' END
    END AS segment_code
  FROM ($clean_rows) r
) c
LEFT JOIN funding_lines l ON l.funding_code = c.rule_code
