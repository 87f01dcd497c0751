WITH requests AS (
    SELECT DISTINCT id, created_at, try_cast(
        regexp_extract(collection_ref, '^[\s\v\x85\pZ]*([+-]?[0-9]+)[\s\v\x85\pZ]*$', 1) AS BIGINT
    ) AS named
    FROM desk_requests WHERE kind = 'delete'
), firsts AS (
    SELECT id, if(row_number() OVER (PARTITION BY named ORDER BY created_at, id) = 1, named, NULL)
                   AS named
    FROM requests
)
SELECT r.id AS request_id, if(c.id IS NULL, 'NOT_FOUND', 'DELETED') AS status, c.id AS collection_id,
       coalesce(len(c.history), 0) + coalesce(len(c.quick_lines), 0) + coalesce(len(c.accruals), 0)
           AS child_rows,
       coalesce((SELECT list_sort(list(DISTINCT a.policy_number)) FROM accepted a
                 WHERE a.collection_id = c.id AND a.policy_number IS NOT NULL), [])
           AS affected_policies
FROM firsts r LEFT JOIN collections c ON c.id = r.named
