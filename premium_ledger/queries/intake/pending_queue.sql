SELECT id AS staging_id, row_number() OVER (ORDER BY created_at, id) AS queue_pos,
       policy_number, element_id, created_at
FROM staging ANTI JOIN accepted USING (policy_number)
WHERE processed_flag = 1
