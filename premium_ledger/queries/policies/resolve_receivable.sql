WITH first_notes AS (
    SELECT v.policy_id, min(t.id) AS trn_id
    FROM vouchers v JOIN gl_transactions t ON t.id = v.trn_id AND t.trt_code = 6
    GROUP BY ALL
)
SELECT p.id AS policy_id, n.trn_id, min(i.serial) AS invoice_serial,
       coalesce(n.trn_id <> 0 AND min(i.serial) <> 0, false) AS found
FROM policies p
LEFT JOIN first_notes n ON n.policy_id = p.id
LEFT JOIN invoices i ON i.trn_id = n.trn_id
GROUP BY p.id, n.trn_id
