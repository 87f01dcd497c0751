-- uses: numbered_policies, priced_payments
SELECT q.policy_number, c.* EXCLUDE (policy_id)
FROM (SELECT DISTINCT policy_number, payment_date FROM desk_requests WHERE kind = 'quote') q
JOIN numbered_policies p USING (policy_number)
JOIN priced_payments c ON c.policy_id = p.id AND c.payment_date = q.payment_date
