WITH dues AS (
    SELECT t.id AS trn_id, coalesce(t.due_amount_fc, 0)::DECIMAL(18,5) AS header_due,
           coalesce(list_sum([d.due_amount_fc FOR d IN due_details]), 0)::DECIMAL(28,5) AS details_due,
           coalesce(sum(i.due_amount), 0)::DECIMAL(28,5) AS invoice_due,
           count(i.serial) AS invoice_count
    FROM gl_transactions t LEFT JOIN invoices i ON i.trn_id = t.id
    WHERE t.trt_code = 6
    GROUP BY ALL
)
SELECT * FROM dues WHERE NOT (header_due = details_due AND details_due = invoice_due)
