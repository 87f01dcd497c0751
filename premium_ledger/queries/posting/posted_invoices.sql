-- uses: posted_journals
SELECT new_invoice_serial AS serial, trn_id, if(tran_type = 'CN', 1, 2) AS line_serial,
       if(tran_type = 'CN', agent_id, customer_id) AS customer_id, 7 AS trt_code,
       if(tran_type = 'CN', net, premium)::DECIMAL(28,5) AS amount, amount AS amount_lc,
       amount AS due_amount, if(tran_type = 'CN', exrate, round(exrate, 5))::DECIMAL(14,8) AS exrate,
       0 AS status, DATE '2024-02-01' AS due_date,
       if(tran_type = 'CN', debit_trn_id, NULL) AS debit_trn_id,
       if(tran_type = 'CN', invoice_serial, NULL) AS debit_invoice_serial
FROM posted_journals
