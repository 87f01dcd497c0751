-- uses: numbered_policies, commission_basis
WITH matches AS (
    SELECT q.policy_number, q.payment_date,
           floor((epoch_us(q.payment_date::TIMESTAMP) - epoch_us(p.effective_date)) / 86400e6)::INT AS days,
           r.cpc_id, r.account_code, r.agent_id AS rule_agent_id, r.comm_type, r.from_day, r.to_day,
           r.percentage, r.is_taxable
    FROM (SELECT DISTINCT policy_number, payment_date FROM desk_requests WHERE kind = 'quote') q
    JOIN numbered_policies p USING (policy_number)
    JOIN commission_basis b ON b.policy_id = p.id
    JOIN (SELECT DISTINCT * FROM commission_rules) r USING (cpc_id, account_code)
    WHERE r.comm_type IN (1, 2, 6) AND r.percentage IS NOT NULL AND days BETWEEN r.from_day AND r.to_day
      AND (r.agent_id IS NULL OR r.agent_id = p.agent_id)
)
SELECT *, rule_agent_id IS NOT NULL OR NOT EXISTS (
           FROM matches own
           WHERE own.rule_agent_id IS NOT NULL AND own.policy_number = m.policy_number
             AND own.payment_date = m.payment_date AND own.cpc_id = m.cpc_id
             AND own.account_code = m.account_code AND own.comm_type = m.comm_type) AS pays
FROM (SELECT *, count(*) AS basis_rows FROM matches GROUP BY ALL) m
