-- uses: posted_collections
WITH notes AS (
    SELECT *, EXISTS (FROM vouchers v JOIN posted_collections USING (policy_id) WHERE v.trn_id = t.id)
                  AS settled
    FROM gl_transactions t WHERE trt_code = 6
), still_open AS (
    SELECT trn_id, sum(due_amount) AS due
    FROM invoices ANTI JOIN posted_collections ON serial = invoice_serial
    GROUP BY trn_id
)
SELECT id AS trn_id, settled, if(settled, 0, due_amount_fc)::DECIMAL(18,5) AS due_amount_fc,
       if(settled, 0, due_amount_lc)::DECIMAL(18,5) AS due_amount_lc,
       if(settled, 0, coalesce(list_sum([d.due_amount_fc FOR d IN due_details]), 0))::DECIMAL(28,5)
           AS details_due_fc,
       if(settled, 0, coalesce(list_sum([d.due_amount_lc FOR d IN due_details]), 0))::DECIMAL(28,5)
           AS details_due_lc,
       coalesce(due, 0)::DECIMAL(28,5) AS invoice_due
FROM notes LEFT JOIN still_open ON still_open.trn_id = notes.id
