WITH stripped AS (
    SELECT job_id, row_no,
           regexp_replace(policy_number, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS number,
           regexp_replace(element_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS element
    FROM upload_rows
), judged AS (
    SELECT job_id, row_no,
           CASE WHEN lower(number) NOT IN ('', 'nan', 'none') THEN number END AS cleaned,
           nullif(element, '') AS element_id,
           CASE WHEN cleaned IS NULL THEN 'BLANK_NUMBER'
                WHEN number IN (SELECT policy_number FROM accepted) THEN 'ALREADY_ACCEPTED'
           END AS error_code
    FROM stripped
)
SELECT job_id, row_no, cleaned AS policy_number, element_id,
       if(error_code IS NULL, 'SUCCESS', 'ERROR') AS status, error_code
FROM judged
