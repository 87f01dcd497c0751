-- uses: process_pending, transaction_log
WITH outcomes AS (
    SELECT policy_number, status, error_code, collection_id FROM process_pending
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY collection_id NULLS LAST) = 1
)
SELECT o.*, count(j.trn_id) AS journals,
       coalesce(sum(j.amount) FILTER (j.tran_type = 'CN'), 0)::DECIMAL(28,5) AS commission_lc
FROM outcomes o LEFT JOIN transaction_log j ON j.collection_id = o.collection_id
GROUP BY ALL
