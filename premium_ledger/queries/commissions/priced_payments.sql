-- The commissions of each policy on every date that a quote, a collection or the outlook asks about.
-- uses: commission_basis
WITH payments AS (
    SELECT p.id AS policy_id, DATE '2024-02-01' + delay::INT AS payment_date
    FROM policies p, range(30) AS days(delay)
    UNION SELECT p.id, r.payment_date FROM desk_requests r JOIN policies p USING (policy_number)
    UNION SELECT p.id, c.created_at::DATE FROM collections c JOIN policies p USING (policy_number)
), aged AS (
    SELECT b.*, payment_date, p.agent_id, p.net_premium,
           floor((epoch_us(payment_date::TIMESTAMP) - epoch_us(b.effective_date)) / 86400e6)::INT
               AS days
    FROM commission_basis b JOIN payments USING (policy_id) JOIN policies p ON p.id = b.policy_id
), agent_taxes AS (
    SELECT id AS agent_id, tax.account_code, min(tax.percentage) AS percentage
    FROM (SELECT id, unnest(taxes) AS tax FROM parties)
    GROUP BY ALL
)
SELECT a.policy_id, a.payment_date, a.voucher_id, r.comm_type, a.days, r.from_day, r.to_day,
       r.percentage, if(r.is_taxable <> 0, coalesce(t.percentage, 0), 0)::DECIMAL(7,4) AS tax_per,
       (a.net_premium::DECIMAL(19,5) * r.percentage * 0.01)::DECIMAL(26,11) AS amount,
       (amount * (1 + tax_per * 0.01))::DECIMAL(35,17) AS amount_with_tax
FROM aged a
JOIN (SELECT DISTINCT * FROM commission_rules) r
    ON r.cpc_id = a.cpc_id AND r.account_code = a.account_code
LEFT JOIN agent_taxes t ON t.agent_id = a.agent_id AND t.account_code = a.account_code
WHERE r.comm_type IN (1, 2, 6) AND r.percentage IS NOT NULL
  AND a.days BETWEEN r.from_day AND r.to_day
  AND (r.agent_id = a.agent_id OR r.agent_id IS NULL)
QUALIFY r.agent_id IS NOT NULL OR count(r.agent_id) OVER (
    PARTITION BY a.voucher_id, a.payment_date, a.cpc_id, a.account_code, r.comm_type) = 0
