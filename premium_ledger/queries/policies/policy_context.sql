-- uses: numbered_policies, day_rates
SELECT p.policy_number, p.id AS policy_id,
       coalesce(nullif(p.acc_customer_id, 0), nullif(p.customer_id, 0)) AS customer_id,
       if(c.id IS NULL, 'Unknown', c.name) AS payee, p.agent_id,
       coalesce(nullif(p.currency, ''), 'EGP') AS currency,
       coalesce(p.net_premium, 0)::DECIMAL(18,5) AS premium,
       coalesce(p.payment_method, 4) AS payment_method,
       if(p.branch_id IN (SELECT branch_id FROM ledger_setup WHERE kind = 'branch'), p.branch_id, 1241)
           AS branch_id,
       coalesce(r.rate, 1)::DECIMAL(14,8) AS exrate
FROM numbered_policies p
LEFT JOIN parties c ON c.id = coalesce(nullif(p.acc_customer_id, 0), nullif(p.customer_id, 0))
LEFT JOIN day_rates r
    ON r.currency = coalesce(nullif(p.currency, ''), 'EGP') AND r.rate_date = DATE '2024-02-01'
