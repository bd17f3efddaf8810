-- Each published date checked against control totals and its own breakdowns (DuckDB).
WITH s AS ($published_summary),
ct AS ($control_totals),
ids AS (SELECT funding_code, funding_id FROM funding_lines),
kids AS (
  SELECT c.funding_id AS child, p.funding_code AS grp
  FROM funding_lines c JOIN funding_lines p ON c.funding_parent_id = p.funding_id
  WHERE c.funding_level = 2 AND p.funding_code IN ('DP01', 'DP02', 'LN01', 'LN02')
),
d AS (
  SELECT s.process_dt,
    max(s.balance) FILTER (WHERE s.funding_code = 'DP')::DECIMAL(38,0) AS dp_bal,
    max(s.balance) FILTER (WHERE s.funding_code = 'LN')::DECIMAL(38,0) AS ln_bal,
    max(s.acct_cnt) FILTER (WHERE s.funding_code = 'DP')::DECIMAL(38,0) AS dp_cnt,
    max(s.acct_cnt) FILTER (WHERE s.funding_code = 'LN')::DECIMAL(38,0) AS ln_cnt,
    sum(s.balance) FILTER (WHERE k.grp = 'DP01')::DECIMAL(38,0) AS dp01,
    sum(s.balance) FILTER (WHERE k.grp = 'DP02')::DECIMAL(38,0) AS dp02,
    sum(s.balance) FILTER (WHERE k.grp = 'LN01')::DECIMAL(38,0) AS ln01,
    sum(s.balance) FILTER (WHERE k.grp = 'LN02')::DECIMAL(38,0) AS ln02
  FROM s LEFT JOIN kids k ON k.child = s.funding_id
  GROUP BY s.process_dt
),
c AS (
  SELECT process_dt,
    max(balance) FILTER (WHERE book = 'deposit') AS dp_ctl, max(balance) FILTER (WHERE book = 'loan') AS ln_ctl,
    max(rows) FILTER (WHERE book = 'deposit')::DECIMAL(38,0) AS dp_rows,
    max(rows) FILTER (WHERE book = 'loan')::DECIMAL(38,0) AS ln_rows
  FROM ct GROUP BY process_dt
),
x AS (
  SELECT d.process_dt, chk.* FROM d LEFT JOIN c USING (process_dt),
  LATERAL (VALUES ('dp_balance', c.dp_ctl, d.dp_bal), ('ln_balance', c.ln_ctl, d.ln_bal),
                  ('dp_count', c.dp_rows, d.dp_cnt), ('ln_count', c.ln_rows, d.ln_cnt),
                  ('dp_tenor', d.dp_bal, d.dp01), ('dp_segment', d.dp_bal, d.dp02),
                  ('ln_tenor', d.ln_bal, d.ln01), ('ln_segment', d.ln_bal, d.ln02)) chk("check", expected, actual)
)
SELECT process_dt, "check", expected::DECIMAL(38,0) AS expected, actual::DECIMAL(38,0) AS actual,
       expected IS NOT DISTINCT FROM actual AS ok
FROM x
