-- uses: validate_policies
WITH judged AS (
    SELECT r.*, CASE
        WHEN r.policy_number IN (SELECT policy_number FROM accepted) THEN 'ALREADY_PROCESSED'
        WHEN v.policy_number IS NULL THEN 'POLICY_NOT_FOUND'
        WHEN NOT v.is_valid THEN v.error_code
        WHEN row_number() OVER (PARTITION BY r.policy_number ORDER BY created_at, id) > 1
            THEN 'ALREADY_PROCESSED'
    END AS error_code
    FROM (SELECT DISTINCT id, created_at, policy_number FROM desk_requests WHERE kind = 'reprocess') r
    LEFT JOIN validate_policies v ON v.policy_number = r.policy_number
), ranked AS (
    SELECT *, if(error_code IS NULL,
                 count(*) FILTER (error_code IS NULL) OVER (ORDER BY created_at, id), NULL) AS n
    FROM judged
)
SELECT id AS request_id, policy_number, if(error_code IS NULL, 'SUCCESS', 'ERROR') AS status,
       error_code, n + (SELECT coalesce(max(id), 0) FROM collections) AS collection_id,
       n + (SELECT coalesce(max(serial), 0) FROM collections) AS collection_serial
FROM ranked
