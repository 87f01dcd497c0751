WITH candidates AS (
    SELECT a.id AS accepted_id, c.id AS collection_id, a.policy_number,
           CASE WHEN c.id = a.collection_id THEN 1 WHEN c.serial = a.collection_id THEN 2
                WHEN c.id IS NOT NULL THEN 3 ELSE 4 END AS test
    FROM accepted a LEFT JOIN collections c USING (policy_number)
)
SELECT accepted_id, collection_id, policy_number, ['ID', 'SERIAL', 'NUMBER', 'NONE'][test] AS link
FROM candidates
QUALIFY row_number() OVER (PARTITION BY accepted_id ORDER BY test, collection_id) = 1
UNION ALL
SELECT NULL, id, policy_number, 'NOT_ACCEPTED'
FROM collections ANTI JOIN accepted USING (policy_number) WHERE status = 5
