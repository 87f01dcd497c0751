SELECT collection_id, count(*) AS journals, min(t.id) AS first_trn_id,
       coalesce(sum(total_amount) FILTER (trt_code = 7), 0)::DECIMAL(28,5) AS commission_total,
       coalesce(sum(total_amount) FILTER (trt_code = 2), 0)::DECIMAL(28,5) AS receipt_total,
       coalesce(sum((SELECT sum(due_amount) FROM invoices i WHERE i.trn_id = t.id)), 0)::DECIMAL(28,5)
           AS open_due
FROM gl_transactions t
WHERE collection_id IS NOT NULL AND collection_id NOT IN (SELECT id FROM collections)
GROUP BY collection_id
