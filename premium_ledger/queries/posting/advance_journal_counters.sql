-- uses: posted_journals, journal_counters
SELECT trt_code, fiscal_year, if(used > 0, coalesce(journal_no, 0) + used, journal_no) AS journal_no,
       coalesce(used, 0) AS added
FROM journal_counters
FULL JOIN (SELECT trt_code, 2024 AS fiscal_year, count(*) AS used FROM posted_journals GROUP BY trt_code)
    USING (trt_code, fiscal_year)
