-- uses: classify_upload
SELECT job_id, row_no, f.created_at::DATE AS report_date,
       strftime(f.created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       policy_number, element_id, status, r.error_code
FROM classify_upload r JOIN upload_files f USING (job_id)
