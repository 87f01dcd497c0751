-- Each journal of the posting run, numbered, with its collection and its commission.
-- uses: posted_collections, posting_amounts, journal_counters
WITH journals AS (
    SELECT c.*, 'CN' AS tran_type, 7 AS trt_code, a.* EXCLUDE (policy_id, exrate)
    FROM posted_collections c JOIN posting_amounts a ON a.policy_id = c.policy_id AND c.calc_flag = 1
    UNION ALL BY NAME
    SELECT *, 'RV' AS tran_type, 2 AS trt_code FROM posted_collections
), placed AS (
    SELECT *, row_number() OVER (
        ORDER BY collection_id, tran_type, comm_type, voucher_id, from_day, to_day, percentage, tax_per
    ) AS place
    FROM journals
), numbered AS (
    SELECT j.*, place + (SELECT coalesce(max(id), 0) FROM gl_transactions) AS trn_id,
           place + (SELECT coalesce(max(serial), 0) FROM invoices) AS new_invoice_serial,
           coalesce(k.journal_no, 0) + row_number() OVER (PARTITION BY tran_type ORDER BY place)
               AS journal_no
    FROM placed j LEFT JOIN journal_counters k ON k.trt_code = j.trt_code AND k.fiscal_year = 2024
)
SELECT *, printf('%s-24-02-%06d', if(tran_type = 'CN', 'CN-COL-01', 'RV-RCT-01'), journal_no)
              AS segment_code
FROM numbered
