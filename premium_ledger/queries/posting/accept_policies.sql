-- uses: process_pending
WITH successes AS (FROM process_pending WHERE status = 'SUCCESS')
SELECT 'accepted' AS list_name, id, policy_number, created_at, collection_id,
       NULL::BIGINT AS collection_serial
FROM accepted
UNION ALL
SELECT 'accepted',
       (SELECT coalesce(max(id), 0) FROM accepted) + row_number() OVER (ORDER BY collection_id),
       policy_number, TIMESTAMP '2024-02-01 10:00:00', collection_id, collection_serial
FROM successes
UNION ALL
SELECT 'staging', id, policy_number, created_at, NULL, NULL
FROM staging ANTI JOIN successes USING (policy_number)
