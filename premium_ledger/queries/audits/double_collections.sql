SELECT id AS collection_id, policy_number, row_number() OVER so_far AS attempt,
       first_value(id) OVER so_far AS first_collection_id,
       (created_at::DATE - lag(created_at::DATE) OVER so_far)::INT AS days_since_previous,
       status = 5 AND count(*) FILTER (status = 5) OVER so_far > 1 AS netted_twice
FROM collections WHERE policy_number IS NOT NULL
WINDOW so_far AS (PARTITION BY policy_number ORDER BY created_at, id)
QUALIFY attempt > 1
