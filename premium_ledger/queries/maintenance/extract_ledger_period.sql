SELECT l.trn_id, l.serial, l.journal_date, t.id IS NOT NULL AS has_header, t.segment_code, t.source,
       l.account_code, l.dr_cr, l.currency, l.amount, l.amount_lc, l.is_deleted
FROM gl_lines l LEFT JOIN gl_transactions t ON t.id = l.trn_id
WHERE year(l.journal_date) = 2023
