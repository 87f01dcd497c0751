-- uses: priced_payments, day_rates
SELECT c.policy_id, c.voucher_id, c.comm_type, c.from_day, c.to_day, c.percentage, c.tax_per,
       coalesce(r.rate, 1)::DECIMAL(14,8) AS exrate,
       round(c.amount, 5)::DECIMAL(28,5) AS amt,
       round(amt * exrate, 5)::DECIMAL(28,5) AS amt_lc,
       if(c.tax_per = 0, amt * 0, round(c.amount_with_tax - amt, 5))::DECIMAL(28,5) AS tax,
       (amt_lc - tax)::DECIMAL(28,5) AS net
FROM priced_payments c
JOIN policies p ON p.id = c.policy_id
LEFT JOIN day_rates r
    ON r.currency = coalesce(nullif(p.currency, ''), 'EGP') AND r.rate_date = c.payment_date
WHERE c.payment_date = DATE '2024-02-01'
