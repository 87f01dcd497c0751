WITH currencies AS (
    SELECT trn_id, min(currency) AS currency FROM gl_lines
    WHERE account_code = 4430 AND is_deleted = 0 GROUP BY trn_id
), rates AS (
    SELECT currency, rate_date, rate FROM ledger_setup WHERE kind = 'rate' AND rate > 0
), rated AS (
    SELECT c.trn_id, c.currency, t.due_amount_fc,
           (SELECT rate FROM rates r WHERE r.currency = c.currency AND rate_date <= t.journal_date::DATE
            ORDER BY rate_date DESC, rate LIMIT 1) AS billed_rate,
           (SELECT rate FROM rates r WHERE r.currency = c.currency AND rate_date <= DATE '2024-02-01'
            ORDER BY rate_date DESC, rate LIMIT 1) AS closing_rate
    FROM gl_transactions t JOIN currencies c ON c.trn_id = t.id
    WHERE t.trt_code = 6 AND t.due_amount_fc <> 0 AND c.currency <> 'EGP'
)
SELECT *, round(due_amount_fc::DECIMAL(19,5) * (closing_rate - billed_rate), 5)::DECIMAL(28,5) AS gain_lc
FROM rated
