SELECT p.id AS policy_id, coalesce((
    SELECT l.cpc_id
    FROM vouchers v JOIN gl_transactions t ON t.id = v.trn_id JOIN gl_lines l ON l.trn_id = t.id
    WHERE v.policy_id = p.id AND l.cpc_id IS NOT NULL
    ORDER BY l.trn_id, l.serial, l.cpc_id LIMIT 1), 0) AS cpc_id
FROM policies p
