-- uses: delete_collections
WITH listed AS (
    SELECT row_number() OVER (ORDER BY created_at::DATE DESC, created_at, id)::INT AS position,
           id AS accepted_id, policy_number, collection_id, created_at AS processed_at
    FROM accepted WHERE collection_id IS NOT NULL
)
SELECT * FROM listed ANTI JOIN delete_collections USING (collection_id)
WHERE position <= 100 AND collection_id IN (SELECT id FROM collections)
