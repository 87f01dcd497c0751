-- uses: numbered_policies, resolve_receivable, commission_eligibility
WITH judged AS (
    SELECT n.policy_number, CASE
        WHEN n.policy_number IN (SELECT policy_number FROM accepted) THEN 'ALREADY_PROCESSED'
        WHEN p.id IS NULL THEN 'POLICY_NOT_FOUND'
        WHEN p.id = 0 THEN 'POLICY_ID_MISSING'
        WHEN coalesce(p.acc_customer_id, 0) = 0 AND coalesce(p.customer_id, 0) = 0
            THEN 'CUSTOMER_MISSING'
        WHEN coalesce(nullif(p.acc_customer_id, 0), p.customer_id) NOT IN (SELECT id FROM parties)
            THEN 'CUSTOMER_UNKNOWN'
        WHEN p.agent_id IS NOT NULL AND p.agent_id NOT IN (SELECT id FROM parties)
            THEN 'AGENT_UNKNOWN'
        WHEN NOT r.found THEN 'RECEIVABLE_NOT_FOUND'
        WHEN e.calc_flag = 1 AND p.net_premium IS NULL THEN 'PREMIUM_MISSING'
        WHEN e.calc_flag = 1 AND p.agent_id IS NULL THEN 'COMMISSION_AGENT_MISSING'
    END AS error_code
    FROM (SELECT policy_number FROM policies UNION SELECT policy_number FROM staging) n
    LEFT JOIN numbered_policies p USING (policy_number)
    LEFT JOIN resolve_receivable r ON r.policy_id = p.id
    LEFT JOIN commission_eligibility e ON e.policy_id = p.id
    WHERE n.policy_number IS NOT NULL
)
SELECT policy_number, error_code IS NULL AS is_valid, error_code FROM judged
