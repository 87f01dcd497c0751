SELECT job_id, row_no, policy_number, element_id
FROM upload_rows JOIN upload_files USING (job_id)
WHERE lower(source_filename) LIKE '%.csv'
