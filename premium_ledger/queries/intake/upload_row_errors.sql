-- uses: classify_upload
SELECT job_id, count(*) AS error_count,
       list({'row_no': row_no, 'policy_number': policy_number, 'error_code': error_code}
            ORDER BY row_no) AS errors
FROM classify_upload WHERE status = 'ERROR'
GROUP BY job_id
