-- uses: posted_journals
SELECT trn_id, collection_id, collection_serial, policy_number, tran_type, comm_type, journal_no,
       segment_code, if(tran_type = 'CN', amt_lc, premium)::DECIMAL(28,5) AS amount
FROM posted_journals
