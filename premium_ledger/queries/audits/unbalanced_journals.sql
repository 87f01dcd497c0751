WITH sides AS (
    SELECT coalesce(t.id, l.trn_id) AS trn_id, count(t.id) > 0 AS has_header,
           count(l.trn_id) AS line_count,
           coalesce(sum(amount_lc) FILTER (dr_cr = 1), 0)::DECIMAL(28,5) AS debit,
           coalesce(sum(amount_lc) FILTER (dr_cr = 2), 0)::DECIMAL(28,5) AS credit
    FROM gl_transactions t FULL JOIN (FROM gl_lines WHERE is_deleted = 0) l ON l.trn_id = t.id
    GROUP BY ALL
)
SELECT trn_id,
       CASE WHEN NOT has_header THEN 'NO_HEADER' WHEN line_count = 0 THEN 'NO_LINES'
            WHEN debit <> credit THEN 'UNBALANCED' END AS problem,
       line_count, debit, credit
FROM sides WHERE problem IS NOT NULL
