-- The greatest stored number of each series.
SELECT trt_code, fiscal_year, max(journal_no) AS journal_no
FROM ledger_setup
WHERE kind = 'counter' AND trt_code IS NOT NULL AND fiscal_year IS NOT NULL
GROUP BY ALL
