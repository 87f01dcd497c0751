-- uses: posted_journals
SELECT trn_id, trt_code, sub_type, journal_no, segment_code,
       TIMESTAMP '2024-02-01 10:00:00' AS journal_date, 2024 AS fiscal_year, 2 AS fiscal_month,
       if(trt_code = 7, 'COL', 'RCT') AS source, if(trt_code = 7, 1241, branch_id) AS branch_id,
       if(trt_code = 7, NULL, 1904) AS cashier_id,
       if(trt_code = 7, amt_lc, premium)::DECIMAL(28,5) AS total_amount,
       if(trt_code = 7,
          name || ' الاعمولة الصادرة عن حافظة توريد رقم ',
          'سند القبض الناتج عن حافظة توريد رقم ') || collection_serial AS notes
FROM posted_journals
LEFT JOIN (VALUES (1, 1, 'Early'), (2, 13, 'Collection'), (6, 4, 'Basic'))
    AS kinds(comm_type, sub_type, name) USING (comm_type)
