-- uses: posted_journals, commission_notes
WITH receipts AS (
    SELECT r.*, coalesce(
        n.agent_id, (SELECT arg_max(party_id, id) FROM commission_notes), r.customer_id
    ) AS credited
    FROM posted_journals r
    ASOF LEFT JOIN (FROM posted_journals WHERE tran_type = 'CN') n ON r.trn_id > n.trn_id
    WHERE r.tran_type = 'RV'
)
SELECT trn_id, serial, serial AS dr_cr, if(serial = 1, 4825, 4430) AS account_code,
       if(serial = 2, customer_id, NULL) AS customer_id, if(serial = 2, credited, NULL) AS agent_id,
       payment_method, payee, currency, round(exrate, 5)::DECIMAL(14,8) AS exrate,
       premium AS amount, premium AS amount_lc
FROM (SELECT *, unnest([1, 2]) AS serial FROM receipts)
