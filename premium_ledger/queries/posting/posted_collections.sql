-- Each success of the posting run with all that is known about its policy.
-- uses: process_pending, policy_context, resolve_receivable, resolve_cost_center
-- uses: commission_eligibility
SELECT o.collection_id, o.collection_serial, c.*, r.trn_id AS debit_trn_id, r.invoice_serial,
       k.cpc_id, e.calc_flag
FROM process_pending o
JOIN policy_context c USING (policy_number)
JOIN resolve_receivable r USING (policy_id)
JOIN resolve_cost_center k USING (policy_id)
JOIN commission_eligibility e USING (policy_id)
WHERE o.status = 'SUCCESS'
