SELECT c.id AS collection_id, if(r.id IS NULL, 'OVERDUE', 'MATCHED') AS status,
       r.id AS receipt_trn_id,
       (epoch_us(r.created_at) - epoch_us(c.created_at)) // 1000000 AS wait_seconds
FROM collections c
LEFT JOIN gl_transactions r ON r.trt_code = 2 AND r.collection_id = c.id
    AND r.created_at BETWEEN c.created_at AND c.created_at + INTERVAL 1 HOUR
WHERE c.collection_type = 1
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY r.created_at, r.id) = 1
