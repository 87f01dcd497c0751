-- uses: booked_lines
WITH months AS (
    SELECT account_code, unnest(generate_series(
        date_trunc('month', min(journal_date)),
        (SELECT date_trunc('month', max(journal_date)) FROM booked_lines), INTERVAL 1 MONTH
    ))::DATE AS period
    FROM booked_lines GROUP BY account_code
), moved AS (
    SELECT m.account_code, m.period,
           coalesce(sum(amount_lc) FILTER (dr_cr = 1), 0)::DECIMAL(28,5) AS debit,
           coalesce(sum(amount_lc) FILTER (dr_cr = 2), 0)::DECIMAL(28,5) AS credit
    FROM months m
    LEFT JOIN booked_lines l ON l.account_code IS NOT DISTINCT FROM m.account_code
                            AND date_trunc('month', l.journal_date) = m.period
    GROUP BY ALL
)
SELECT account_code, period, (sum(debit - credit) OVER so_far - debit + credit)::DECIMAL(28,5) AS opening,
       debit, credit, (sum(debit - credit) OVER so_far)::DECIMAL(28,5) AS closing
FROM moved WINDOW so_far AS (PARTITION BY account_code ORDER BY period)
