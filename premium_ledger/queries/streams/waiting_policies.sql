-- uses: pending_queue
SELECT policy_number, staging_id, element_id, created_at, count(*) OVER same_number AS pending_rows,
       min(created_at) OVER same_number AS waiting_since
FROM pending_queue WINDOW same_number AS (PARTITION BY policy_number)
QUALIFY queue_pos = max(queue_pos) OVER same_number
