-- uses: classify_upload
SELECT f.job_id, f.source_filename, if(f.error_code IS NULL, 'SUCCESS', 'ERROR') AS status,
       f.error_code, if(f.error_code IS NULL, count(r.row_no), NULL) AS total_rows,
       count(*) FILTER (r.status = 'SUCCESS') AS success_rows,
       count(*) FILTER (r.status = 'ERROR') AS error_rows
FROM upload_files f LEFT JOIN classify_upload r USING (job_id)
GROUP BY f.job_id, f.source_filename, f.error_code
