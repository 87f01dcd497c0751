SELECT c.id::VARCHAR AS collection_id, c.created_at::DATE AS report_date,
       row_number() OVER (same_day ORDER BY c.created_at DESC, c.id DESC) AS position,
       c.serial::VARCHAR AS serial, policy_number,
       strftime(c.created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       if(c.status = 3, 'SUCCESS', 'PENDING') AS status,
       count(*) FILTER (c.status = 3) OVER same_day AS success_count,
       count(*) FILTER (c.status <> 3) OVER same_day AS skipped_count
FROM collections c WINDOW same_day AS (PARTITION BY c.created_at::DATE)
