WITH days AS (
    SELECT unnest(generate_series(min(created_at::DATE), max(created_at::DATE), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM collections
)
SELECT report_date, count(id) AS total, count(*) FILTER (status = 3) AS success,
       total - success AS errors
FROM days LEFT JOIN collections ON created_at::DATE = report_date
GROUP BY report_date
