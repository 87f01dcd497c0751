-- uses: numbered_policies, priced_payments
SELECT p.agent_id, coalesce(nullif(p.currency, ''), 'EGP') AS currency, c.payment_date,
       count(DISTINCT p.id) AS policy_count, count(*) AS commission_rows,
       sum(round(c.amount, 5))::DECIMAL(28,5) AS amount
FROM numbered_policies p
JOIN priced_payments c ON c.policy_id = p.id
ANTI JOIN accepted a ON a.policy_number = p.policy_number
WHERE p.agent_id IS NOT NULL AND p.net_premium IS NOT NULL
  AND c.payment_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-01'
GROUP BY ALL
