WITH used AS (
    SELECT trt_code, year(journal_date)::INT AS fiscal_year, journal_no, count(*) AS journals
    FROM gl_transactions
    WHERE trt_code IS NOT NULL AND journal_date IS NOT NULL AND journal_no IS NOT NULL
    GROUP BY ALL
)
SELECT trt_code, fiscal_year, journal_no + 1 AS first_no,
       lead(journal_no) OVER (PARTITION BY trt_code, fiscal_year ORDER BY journal_no) - 1 AS last_no,
       'GAP' AS problem, 0::BIGINT AS journals
FROM used QUALIFY last_no >= first_no
UNION ALL
SELECT trt_code, fiscal_year, journal_no, journal_no, 'REPEAT', journals FROM used WHERE journals > 1
