-- Unsuccessful runs; NULL when none (DuckDB).
SELECT nullif(count(*) FILTER (WHERE NOT coalesce(is_successful, false)), 0)::BIGINT AS failed FROM run_log
