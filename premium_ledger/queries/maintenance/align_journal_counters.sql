-- uses: journal_counters, journal_counter_drift
SELECT trt_code, fiscal_year, coalesce(ledger_no, journal_no) AS journal_no,
       ledger_no IS NOT NULL AS was_behind
FROM journal_counters
FULL JOIN (FROM journal_counter_drift WHERE state = 'BEHIND') USING (trt_code, fiscal_year)
