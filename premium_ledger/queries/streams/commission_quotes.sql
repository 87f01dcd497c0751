-- uses: calculate_commissions
SELECT r.id AS request_id, policy_number, payment_date, count(c.comm_type) AS commission_rows,
       if(commission_rows = 0, 0, sum(round(c.amount, 5)))::DECIMAL(28,5) AS amount,
       if(commission_rows = 0, 0, sum(round(c.amount_with_tax, 5)))::DECIMAL(28,5) AS amount_with_tax
FROM (SELECT DISTINCT id, policy_number, payment_date FROM desk_requests WHERE kind = 'quote') r
LEFT JOIN calculate_commissions c USING (policy_number, payment_date)
GROUP BY r.id, policy_number, payment_date
