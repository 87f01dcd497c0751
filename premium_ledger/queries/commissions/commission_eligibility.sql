-- uses: resolve_receivable, posting_amounts
WITH judged AS (
    SELECT policy_id, earned, CASE
        WHEN NOT found THEN 'NO_RECEIVABLE'
        WHEN trn_id IN (SELECT trn_id FROM gl_lines WHERE account_code = 4430 AND agent_id IS NULL)
            THEN 'NO_LINE_AGENT'
        WHEN earned IS NULL THEN 'NO_COMMISSION'
    END AS skip_reason
    FROM resolve_receivable
    LEFT JOIN (SELECT policy_id, count(*) AS earned FROM posting_amounts GROUP BY ALL) USING (policy_id)
)
SELECT policy_id, (skip_reason IS NULL)::INT AS calc_flag, skip_reason,
       if(skip_reason IS NULL, earned, 0) AS commission_rows
FROM judged
