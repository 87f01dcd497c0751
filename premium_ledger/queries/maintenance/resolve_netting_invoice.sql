WITH candidates AS (
    SELECT id, invoice_serial, invoice_serial IN (SELECT serial FROM invoices) AS still_exists,
           (SELECT nullif(max(i.serial), 0) FROM invoices i WHERE i.trn_id = c.debit_trn_id) AS latest
    FROM collections c WHERE status = 3
)
SELECT id AS collection_id,
       CASE WHEN coalesce(invoice_serial, 0) = 0 THEN 'SKIPPED' WHEN still_exists THEN 'KEPT'
            WHEN latest IS NULL THEN 'SKIPPED' ELSE 'REPLACED' END AS outcome,
       CASE outcome WHEN 'KEPT' THEN invoice_serial WHEN 'REPLACED' THEN latest END AS netting_serial
FROM candidates
