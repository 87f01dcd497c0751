-- uses: journal_counters
WITH numbered AS (
    SELECT t.id, t.trt_code, t.journal_date, year(t.journal_date)::INT AS fiscal_year,
           coalesce(k.journal_no, 0) + row_number() OVER (
               PARTITION BY t.trt_code, year(t.journal_date) ORDER BY t.journal_date, t.id) AS number
    FROM gl_transactions t
    LEFT JOIN journal_counters k ON k.trt_code = t.trt_code AND k.fiscal_year = year(t.journal_date)
    WHERE t.journal_no IS NULL AND t.trt_code IN (2, 7) AND t.journal_date IS NOT NULL
), coded AS (
    SELECT *, printf('%s-%s-%06d', if(trt_code = 2, 'RV-RCT-01', 'CN-COL-01'),
                     strftime(journal_date, '%y-%m'), number) AS code
    FROM numbered
)
SELECT id AS trn_id,
       CASE WHEN code IS NULL THEN 'INVALID'
            WHEN code IN (SELECT segment_code FROM gl_transactions) THEN 'COLLISION' ELSE 'OK'
       END AS status,
       fiscal_year, number AS journal_no, code AS segment_code
FROM gl_transactions t LEFT JOIN coded USING (id)
WHERE t.journal_no IS NULL
