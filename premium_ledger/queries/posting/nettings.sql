-- uses: posted_journals
SELECT collection_id, row_number() OVER (ORDER BY collection_id) AS netting_id, debit_trn_id,
       1 AS debit_line, invoice_serial, trn_id AS receipt_trn_id, 2 AS receipt_line,
       premium AS amount, premium AS amount_lc
FROM posted_journals WHERE tran_type = 'RV'
