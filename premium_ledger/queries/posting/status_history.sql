-- uses: process_pending
SELECT id AS collection_id, entry.status, entry.created_at, false AS is_new
FROM (SELECT id, unnest(history) AS entry FROM collections) WHERE entry IS NOT NULL
UNION ALL
SELECT collection_id, unnest([1, 2, 3, 5]), TIMESTAMP '2024-02-01 10:00:00', true
FROM process_pending WHERE status = 'SUCCESS'
