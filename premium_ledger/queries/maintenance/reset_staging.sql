-- uses: delete_collections
WITH marked AS (
    SELECT *, EXISTS (FROM accepted a JOIN delete_collections USING (collection_id)
                      WHERE a.policy_number = s.policy_number) AS was_reset
    FROM staging s
)
SELECT id, was_reset, if(was_reset, NULL, element_id) AS element_id, policy_number, created_at,
       if(was_reset, 0, processed_flag) AS processed_flag,
       if(was_reset, NULL, processed_at) AS processed_at, if(was_reset, NULL, error_msg) AS error_msg
FROM marked
