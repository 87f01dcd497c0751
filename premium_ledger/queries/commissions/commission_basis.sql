SELECT p.id AS policy_id, v.id AS voucher_id, v.trn_id, l.cpc_id, l.account_code,
       l.agent_id AS line_agent_id, p.effective_date
FROM policies p
JOIN vouchers v ON v.policy_id = p.id
JOIN gl_transactions t ON t.id = v.trn_id
JOIN gl_lines l ON l.trn_id = t.id
WHERE (list_contains(v.share_roles, 1) OR list_contains(v.share_roles, 2))
  AND l.serial = 2 AND l.is_deleted = 0 AND l.trt_code = 6
