-- uses: posted_journals
WITH lines AS (
    SELECT trn_id, 1 AS serial, 2 AS dr_cr, 4508 AS account_code, policy_number, agent_id,
           NULL::BIGINT AS cpc_id, net AS amount
    FROM posted_journals WHERE tran_type = 'CN'
    UNION ALL
    SELECT trn_id, 2, 2, 4522, policy_number, NULL, cpc_id, tax FROM posted_journals WHERE tax > 0
    UNION ALL
    SELECT trn_id, 3, 1, CASE comm_type WHEN 1 THEN 4617 WHEN 2 THEN 4618 ELSE 4616 END,
           policy_number, NULL, cpc_id, amt_lc
    FROM posted_journals WHERE tran_type = 'CN'
)
SELECT * EXCLUDE (amount), 'EGP' AS currency, amount, amount AS amount_lc FROM lines
