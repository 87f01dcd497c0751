-- uses: day_rates
SELECT l.currency, l.journal_date, r.rate IS NOT NULL AS has_rate,
       coalesce(r.rate, 1)::DECIMAL(14,8) AS day_rate, count(*) AS line_count,
       count(*) FILTER (l.exrate IS NULL OR abs(l.exrate - coalesce(r.rate, 1)) > 0.00001)
           AS off_rate_lines,
       coalesce(sum(l.amount_lc), 0)::DECIMAL(28,5) AS booked_lc,
       coalesce(sum(round(l.amount::DECIMAL(19,5) * coalesce(r.rate, 1), 5)), 0)::DECIMAL(28,5)
           AS expected_lc
FROM gl_lines l LEFT JOIN day_rates r ON r.currency = l.currency AND r.rate_date = l.journal_date
WHERE l.is_deleted = 0 AND l.journal_date IS NOT NULL AND l.currency <> 'EGP'
GROUP BY l.currency, l.journal_date, r.rate
