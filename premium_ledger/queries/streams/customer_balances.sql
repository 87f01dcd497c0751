SELECT customer_id, coalesce(l.currency, 'EGP') AS currency, count(*) AS line_count,
       coalesce(sum(amount) FILTER (dr_cr = 1), 0)::DECIMAL(28,5) AS billed,
       coalesce(sum(amount) FILTER (dr_cr = 2), 0)::DECIMAL(28,5) AS received,
       (billed - received)::DECIMAL(28,5) AS balance, max(journal_date) AS last_journal_date
FROM (SELECT DISTINCT * FROM gl_lines) l
WHERE account_code = 4430 AND is_deleted = 0 AND dr_cr IN (1, 2) AND customer_id IS NOT NULL
GROUP BY customer_id, coalesce(l.currency, 'EGP')
