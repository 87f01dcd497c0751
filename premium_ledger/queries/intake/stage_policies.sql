-- uses: classify_upload
WITH winners AS (
    SELECT r.*, f.created_at, r.error_code IS NOT NULL AS is_accepted
    FROM classify_upload r JOIN upload_files f USING (job_id)
    WHERE policy_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY policy_number ORDER BY f.created_at DESC, job_id DESC, row_no DESC) = 1
)
SELECT id, element_id, policy_number, created_at, processed_flag, processed_at, error_msg
FROM staging ANTI JOIN winners USING (policy_number)
UNION ALL
SELECT s.id, w.element_id, policy_number, s.created_at, 3, TIMESTAMP '2024-02-01 10:00:00',
       'Duplicate policy number'
FROM staging s JOIN winners w USING (policy_number) WHERE is_accepted
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM staging)
           + row_number() OVER (ORDER BY created_at, job_id, row_no),
       element_id, policy_number, TIMESTAMP '2024-02-01 10:00:00', if(is_accepted, 3, 1),
       if(is_accepted, TIMESTAMP '2024-02-01 10:00:00', NULL),
       if(is_accepted, 'Duplicate policy number', NULL)
FROM winners WHERE NOT is_accepted OR policy_number NOT IN (SELECT policy_number FROM staging)
