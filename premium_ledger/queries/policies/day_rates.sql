-- The lowest rate of each currency and day.
SELECT currency, rate_date, min(rate) AS rate
FROM ledger_setup WHERE kind = 'rate' AND rate IS NOT NULL
GROUP BY ALL
