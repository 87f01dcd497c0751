-- uses: commission_basis
WITH rules AS MATERIALIZED (
    SELECT row_number() OVER () AS rule_no, * FROM (SELECT DISTINCT * FROM commission_rules)
), matches AS (
    SELECT r.rule_no, r.agent_id IS NOT NULL OR count(r.agent_id) OVER (
               PARTITION BY b.voucher_id, b.cpc_id, b.account_code, r.comm_type) = 0 AS applies
    FROM commission_basis b
    JOIN policies p ON p.id = b.policy_id
    JOIN rules r ON r.cpc_id = b.cpc_id AND r.account_code = b.account_code
    WHERE r.comm_type IN (1, 2, 6) AND r.percentage IS NOT NULL
      AND (r.agent_id IS NULL OR r.agent_id = p.agent_id)
      AND floor((epoch_us(TIMESTAMP '2024-02-01') - epoch_us(b.effective_date)) / 86400e6)
          BETWEEN r.from_day AND r.to_day
)
SELECT r.* EXCLUDE (rule_no), count(m.rule_no) AS matched, count(*) FILTER (m.applies) AS applied
FROM rules r LEFT JOIN matches m ON m.rule_no = r.rule_no
GROUP BY ALL
