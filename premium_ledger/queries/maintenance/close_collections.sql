-- uses: resolve_netting_invoice
WITH receipts AS (
    SELECT * FROM gl_transactions WHERE trt_code = 2
    QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY id) = 1
)
SELECT c.id AS collection_id,
       coalesce(r.id IS NOT NULL AND n.outcome <> 'SKIPPED', false) AS closed_now,
       if(closed_now, 5, c.status) AS status,
       if(closed_now AND c.collection_type = 1 AND contains(r.source, 'RCT'), r.id, c.trn_id) AS trn_id,
       c.status_date
FROM collections c
LEFT JOIN receipts r ON r.collection_id = c.id
LEFT JOIN resolve_netting_invoice n ON n.collection_id = c.id
