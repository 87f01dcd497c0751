-- uses: process_pending, transaction_log, collection_documents
WITH labelled AS (
    SELECT unnest(['TOTAL', o.status, o.error_code]) AS outcome, o.staging_id, o.policy_number,
           j.journals, d.amount_lc
    FROM process_pending o
    LEFT JOIN collection_documents d USING (collection_id)
    LEFT JOIN (SELECT collection_id, count(*) AS journals FROM transaction_log GROUP BY ALL) j
        USING (collection_id)
    UNION ALL BY NAME
    SELECT unnest(['TOTAL', 'SUCCESS', 'ERROR']) AS outcome
)
SELECT outcome, count(staging_id) AS queue_rows, count(DISTINCT policy_number) AS policy_numbers,
       coalesce(sum(journals), 0)::BIGINT AS journals,
       coalesce(sum(amount_lc), 0)::DECIMAL(28,5) AS premium_lc
FROM labelled WHERE outcome IS NOT NULL
GROUP BY outcome
