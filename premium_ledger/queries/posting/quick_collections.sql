-- uses: pending_queue, insured_policies, day_rates
WITH collected AS (
    SELECT q.staging_id, row_number() OVER (ORDER BY q.queue_pos) AS n, p.acc_customer_id,
           round(p.net_premium::DECIMAL(19,5) * coalesce(nullif(r.rate, 0), 1), 5) AS total_debit,
           'Collection - ' || coalesce(c.name, 'Unknown') AS notes
    FROM pending_queue q
    JOIN insured_policies p USING (policy_number)
    LEFT JOIN parties c ON c.id = p.acc_customer_id
    LEFT JOIN day_rates r ON r.currency = p.currency AND r.rate_date = DATE '2024-02-01'
    WHERE p.net_premium IS NOT NULL
)
SELECT staging_id, policy_number,
       CASE WHEN p.id IS NULL THEN 'POLICY_NOT_FOUND'
            WHEN p.net_premium IS NULL THEN 'PREMIUM_MISSING' END AS error_code,
       n + (SELECT coalesce(max(id), 0) FROM collections) AS collection_id,
       n + (SELECT coalesce(max(serial), 0) FROM collections) AS collection_serial,
       c.acc_customer_id AS customer_id, total_debit::DECIMAL(28,5) AS total_debit, notes
FROM pending_queue
LEFT JOIN insured_policies p USING (policy_number)
LEFT JOIN collected c USING (staging_id)
