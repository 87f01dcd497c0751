-- uses: pending_queue
SELECT policy_number, staging_id, element_id, created_at,
       row_number() OVER (ORDER BY created_at, staging_id) AS queue_pos
FROM pending_queue q
WHERE q.queue_pos IN (SELECT max(queue_pos) FROM pending_queue GROUP BY policy_number)
