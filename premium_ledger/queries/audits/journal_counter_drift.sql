-- uses: journal_counters
SELECT trt_code, fiscal_year, coalesce(max(k.journal_no), 0) AS counter_no,
       coalesce(max(t.journal_no), 0) AS ledger_no,
       count(*) FILTER (t.journal_no > coalesce(k.journal_no, 0)) AS journals_above,
       CASE WHEN counter_no < ledger_no THEN 'BEHIND' WHEN counter_no > ledger_no THEN 'AHEAD'
            ELSE 'IN_STEP' END AS state
FROM journal_counters k
FULL JOIN (SELECT trt_code, year(journal_date)::INT AS fiscal_year, journal_no FROM gl_transactions
           WHERE trt_code IS NOT NULL AND journal_date IS NOT NULL AND journal_no IS NOT NULL) t
    USING (trt_code, fiscal_year)
GROUP BY trt_code, fiscal_year
