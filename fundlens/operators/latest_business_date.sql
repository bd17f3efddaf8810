(SELECT max(process_dt) FROM (
   SELECT DISTINCT process_dt FROM deposit_snapshots WHERE account_id IS NOT NULL
   INTERSECT
   SELECT DISTINCT process_dt FROM loan_snapshots WHERE account_id IS NOT NULL))
