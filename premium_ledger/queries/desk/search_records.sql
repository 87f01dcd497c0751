WITH hits AS (
    SELECT 'staging' AS list_name, id, policy_number AS label, created_at FROM staging
    WHERE processed_flag = 1 AND (policy_number ILIKE '%mtr/23%' OR element_id ILIKE '%mtr/23%')
      AND (policy_number ILIKE '%el-%' OR element_id ILIKE '%el-%')
    UNION
    SELECT 'accepted', id, policy_number, created_at FROM accepted
    WHERE processed_flag = 2 AND (policy_number ILIKE '%med/%' OR element_id ILIKE '%med/%')
    UNION
    SELECT 'uploads', id, source_filename, created_at FROM desk_requests
    WHERE kind = 'upload' AND contains(lower(source_filename), 'branch_')
      AND contains(lower(source_filename), '.xlsx')
)
SELECT list_name, id,
       row_number() OVER (PARTITION BY list_name ORDER BY created_at DESC, id DESC) AS position,
       label, created_at
FROM hits WHERE created_at >= DATE '2023-07-01'
