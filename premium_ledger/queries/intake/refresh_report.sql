-- uses: classify_upload, reprocess_policies
WITH last_retries AS (
    SELECT o.* FROM reprocess_policies o
    JOIN (SELECT DISTINCT id, created_at FROM desk_requests) d ON d.id = o.request_id
    QUALIFY row_number() OVER (PARTITION BY o.policy_number ORDER BY d.created_at DESC, d.id DESC) = 1
), overlaid AS (
    SELECT job_id, row_no, r.policy_number, l.request_id IS NOT NULL AS retried,
           if(retried, l.status, r.status) AS status,
           if(retried, l.error_code, r.error_code) AS error_code, l.collection_id
    FROM classify_upload r LEFT JOIN last_retries l USING (policy_number)
)
SELECT *, count(*) FILTER (status = 'SUCCESS') OVER job AS success_count,
       count(*) FILTER (status = 'ERROR') OVER job AS error_count
FROM overlaid WINDOW job AS (PARTITION BY job_id)
