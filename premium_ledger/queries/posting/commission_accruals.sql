-- uses: posted_journals
SELECT trn_id AS credit_note_id, collection_id, comm_type, serial, debit_account, credit_account,
       debit_trn_id AS parent_trn_id, customer_id, agent_id, cpc_id,
       (percentage * 0.01)::DECIMAL(7,6) AS comm_perc, (tax_per * 0.01)::DECIMAL(7,6) AS tax_perc,
       amt AS amount, amt_lc AS amount_lc, tax AS tax_amount
FROM posted_journals
JOIN (VALUES (1, 2, 4617, 4508), (2, 3, 4618, 4508), (6, 1, 4616, 4507))
    AS accounts(comm_type, serial, debit_account, credit_account) USING (comm_type)
