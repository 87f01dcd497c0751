WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([customer_id, acc_customer_id]) AS a, unnest([acc_customer_id, customer_id]) AS b
    FROM policies
    WHERE customer_id IN (SELECT id FROM parties WHERE id <> 0)
      AND acc_customer_id IN (SELECT id FROM parties WHERE id <> 0)
), reached(party_id, origin) AS (
    SELECT id, id FROM parties
    UNION
    SELECT l.b, r.origin FROM reached r JOIN links l ON l.a = r.party_id WHERE r.origin < l.b
), members AS (
    SELECT party_id, min(origin) AS group_id FROM reached GROUP BY party_id
), dues AS (
    SELECT customer_id AS party_id, sum(round(due_amount::DECIMAL(19,5) * exrate, 5)) AS due
    FROM invoices WHERE trt_code = 6 AND due_amount > 0 GROUP BY ALL
)
SELECT party_id, group_id, count(*) OVER whole AS group_size,
       coalesce(sum(due) OVER whole, 0)::DECIMAL(28,5) AS group_due_lc
FROM members LEFT JOIN dues USING (party_id) WINDOW whole AS (PARTITION BY group_id)
