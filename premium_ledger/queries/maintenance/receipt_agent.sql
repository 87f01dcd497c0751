-- uses: commission_notes
SELECT r.id AS trn_id, latest.id AS credit_note_id,
       coalesce(latest.party_id, c.customer_id) AS agent_id,
       coalesce((SELECT arg_max(n.party_id, n.id) FROM commission_notes n
                 WHERE n.collection_id = r.collection_id AND n.id < r.id), c.customer_id)
           AS own_agent_id
FROM (FROM gl_transactions WHERE trt_code = 2) r
ASOF LEFT JOIN commission_notes latest ON r.id > latest.id
LEFT JOIN collections c ON c.id = r.collection_id
