-- uses: booked_lines
WITH items AS (
    SELECT customer_id, currency, dr_cr, trn_id, sum(amount) AS amount, min(journal_date) AS day
    FROM booked_lines WHERE account_code = 4430 AND amount > 0
    GROUP BY ALL
), laid AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id, currency, dr_cr ORDER BY day, trn_id) AS upto
    FROM items
)
SELECT customer_id, currency, d.trn_id AS debit_trn_id, c.trn_id AS credit_trn_id,
       (least(d.upto, c.upto) - greatest(d.upto - d.amount, c.upto - c.amount))::DECIMAL(28,5)
           AS allocated
FROM laid d JOIN laid c USING (customer_id, currency)
WHERE d.dr_cr = 1 AND c.dr_cr = 2 AND allocated > 0
