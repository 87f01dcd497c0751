-- uses: posted_collections
SELECT collection_id, collection_serial, policy_number, customer_id, agent_id, branch_id, payee,
       payment_method, currency, exrate, premium AS amount,
       round(premium::DECIMAL(19,5) * exrate, 5)::DECIMAL(28,5) AS amount_lc,
       debit_trn_id, invoice_serial, calc_flag, 5 AS status,
       TIMESTAMP '2024-02-01 10:00:00' AS created_at
FROM posted_collections
