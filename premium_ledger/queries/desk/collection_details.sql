WITH lines AS (
    SELECT id, list(line ORDER BY line.line_num NULLS LAST, line.debit_amount NULLS LAST,
                                  line.credit_amount NULLS LAST) AS details
    FROM (SELECT id, unnest(quick_lines) AS line FROM collections) WHERE line IS NOT NULL
    GROUP BY id
)
SELECT c.id AS collection_id, serial, status, status_date, total_debit AS total_amount, policy_number,
       p.name AS customer_name, coalesce(l.details, []) AS details
FROM collections c LEFT JOIN parties p ON p.id = c.customer_id LEFT JOIN lines l ON l.id = c.id
