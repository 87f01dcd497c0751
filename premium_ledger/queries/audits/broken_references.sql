WITH links AS (
    SELECT unnest([
        'policies.acc_customer_id', 'policies.agent_id', 'gl_lines.agent_id', 'vouchers.policy_id',
        'vouchers.trn_id', 'gl_lines.trn_id', 'invoices.trn_id', 'collections.invoice_serial',
        'accepted.collection_id', 'staging.policy_number'
    ]) AS link
), checked(link, value, found) AS (
    SELECT 'policies.acc_customer_id', acc_customer_id::VARCHAR,
           acc_customer_id IN (SELECT id FROM parties) FROM policies
    UNION ALL SELECT 'policies.agent_id', agent_id, agent_id IN (SELECT id FROM parties) FROM policies
    UNION ALL SELECT 'gl_lines.agent_id', agent_id, agent_id IN (SELECT id FROM parties) FROM gl_lines
    UNION ALL SELECT 'vouchers.policy_id', policy_id, policy_id IN (SELECT id FROM policies)
              FROM vouchers
    UNION ALL SELECT 'vouchers.trn_id', trn_id, trn_id IN (SELECT id FROM gl_transactions) FROM vouchers
    UNION ALL SELECT 'gl_lines.trn_id', trn_id, trn_id IN (SELECT id FROM gl_transactions) FROM gl_lines
    UNION ALL SELECT 'invoices.trn_id', trn_id, trn_id IN (SELECT id FROM gl_transactions) FROM invoices
    UNION ALL SELECT 'collections.invoice_serial', invoice_serial,
                     invoice_serial IN (SELECT serial FROM invoices) FROM collections
    UNION ALL SELECT 'accepted.collection_id', collection_id,
                     collection_id IN (SELECT id FROM collections) FROM accepted
    UNION ALL SELECT 'staging.policy_number', policy_number,
                     policy_number IN (SELECT policy_number FROM policies) FROM staging
)
SELECT links.link, count(checked.link) AS total_rows, count(checked.link) - count(value) AS null_rows,
       count(value) FILTER (found IS NOT TRUE) AS dangling_rows,
       count(DISTINCT value) FILTER (found IS NOT TRUE) AS dangling_values
FROM links LEFT JOIN checked ON checked.link = links.link
GROUP BY links.link
