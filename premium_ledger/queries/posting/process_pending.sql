-- uses: pending_queue, validate_policies
WITH judged AS (
    SELECT q.*, coalesce(v.error_code, if(
        q.queue_pos > min(q.queue_pos) OVER (PARTITION BY policy_number), 'ALREADY_PROCESSED', NULL
    )) AS error_code
    FROM pending_queue q JOIN validate_policies v USING (policy_number)
), ranked AS (
    SELECT *, if(error_code IS NULL, count(*) FILTER (error_code IS NULL) OVER (ORDER BY queue_pos), NULL)
                  AS n
    FROM judged
)
SELECT staging_id, policy_number, if(error_code IS NULL, 'SUCCESS', 'ERROR') AS status, error_code,
       n + (SELECT coalesce(max(id), 0) FROM collections) AS collection_id,
       n + (SELECT coalesce(max(serial), 0) FROM collections) AS collection_serial
FROM ranked
