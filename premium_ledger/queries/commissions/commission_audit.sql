-- uses: numbered_policies, priced_payments
WITH due AS (
    SELECT p.policy_number, c.payment_date, c.comm_type, sum(round(c.amount, 5)) AS amount
    FROM numbered_policies p JOIN priced_payments c ON c.policy_id = p.id
    GROUP BY ALL
), compared AS (
    SELECT c.id AS collection_id, kinds.comm_type,
           if(c.debit_trn_id IN (SELECT trn_id FROM gl_lines
                                 WHERE account_code = 4430 AND agent_id IS NULL),
              0, coalesce(d.amount, 0))::DECIMAL(28,5) AS expected,
           coalesce(list_sum([a.amount FOR a IN c.accruals IF a.comm_type = kinds.comm_type]), 0)
               ::DECIMAL(28,5) AS booked
    FROM collections c
    JOIN (VALUES (1), (2), (6)) AS kinds(comm_type) ON c.collection_type = 1 AND c.status IN (3, 5)
    LEFT JOIN due d ON d.policy_number = c.policy_number AND d.payment_date = c.created_at::DATE
                   AND d.comm_type = kinds.comm_type
)
SELECT *, (booked - expected)::DECIMAL(28,5) AS difference
FROM compared WHERE abs(booked - expected) > 0.01
