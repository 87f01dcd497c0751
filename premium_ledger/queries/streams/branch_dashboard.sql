SELECT created_at::DATE AS report_date, coalesce(branch_id, 1241) AS branch_id, count(*) AS total,
       count(*) FILTER (status = 3) AS success, count(*) FILTER (status <> 3) AS errors,
       count(*) FILTER (status = 5) AS netted, max(created_at) AS last_created_at
FROM collections GROUP BY ALL
