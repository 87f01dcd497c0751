-- The ledger's invoiced commission notes with the party of their first invoice.
SELECT t.id, t.collection_id, arg_min(i.customer_id, i.serial) AS party_id
FROM gl_transactions t JOIN invoices i ON i.trn_id = t.id
WHERE t.source = 'COL' AND contains(t.segment_code, 'CN-COL-01')
GROUP BY ALL
