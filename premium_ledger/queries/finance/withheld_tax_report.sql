WITH lines AS (
    SELECT t.id, date_trunc('month', t.journal_date)::DATE AS period, l.account_code, l.amount_lc,
           min(l.agent_id) FILTER (l.account_code = 4508) OVER (PARTITION BY t.id) AS agent_id
    FROM gl_transactions t
    JOIN (SELECT DISTINCT * FROM gl_lines WHERE is_deleted = 0) l ON l.trn_id = t.id
    WHERE t.trt_code = 7 AND t.source = 'COL' AND t.journal_date IS NOT NULL
), monthly AS (
    SELECT agent_id, period, p.name AS agent_name, count(DISTINCT l.id) AS credit_notes,
           coalesce(sum(amount_lc) FILTER (account_code IN (4616, 4617, 4618)), 0)::DECIMAL(28,5)
               AS gross,
           coalesce(sum(amount_lc) FILTER (account_code = 4522), 0)::DECIMAL(28,5) AS tax,
           coalesce(sum(amount_lc) FILTER (account_code = 4508), 0)::DECIMAL(28,5) AS net
    FROM lines l LEFT JOIN parties p ON p.id = l.agent_id
    WHERE agent_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(tax) OVER (PARTITION BY agent_id, year(period) ORDER BY period))::DECIMAL(28,5)
              AS tax_to_date
FROM monthly
