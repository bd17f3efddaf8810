-- Book totals (DuckDB).
SELECT process_dt, book, CASE WHEN grp = 'deposit' THEN (SELECT funding_id FROM funding_lines WHERE funding_code = 'DP') ELSE (SELECT funding_id FROM funding_lines WHERE funding_code = 'LN') END AS funding_id, balance, acct_cnt, interest_rate, transfer_rate
FROM (
SELECT process_dt, book, book AS grp,
       CAST(sum(balance) AS BIGINT) AS balance, count(*) AS acct_cnt,
       CAST(CAST(sign(sum(CAST(interest_rate * 100 AS BIGINT))::HUGEINT)
                 * ((2 * abs(sum(CAST(interest_rate * 100 AS BIGINT))::HUGEINT) * 10000 + count(interest_rate))
                    // (2 * count(interest_rate))) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(12,6)) AS interest_rate,
       CAST(CAST(sign(sum(CAST(transfer_rate * 100 AS BIGINT))::HUGEINT)
                 * ((2 * abs(sum(CAST(transfer_rate * 100 AS BIGINT))::HUGEINT) * 10000 + count(transfer_rate))
                    // (2 * count(transfer_rate))) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(12,6)) AS transfer_rate
FROM ($classified_rows) GROUP BY process_dt, book, book
) p
