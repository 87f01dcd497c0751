WITH RECURSIVE billed AS (
    SELECT DISTINCT v.policy_id, v.trn_id, t.due_amount_lc
    FROM vouchers v
    JOIN policies p ON p.id = v.policy_id
    JOIN gl_transactions t ON t.id = v.trn_id AND t.trt_code = 6
), reached(policy_id, origin) AS (
    SELECT id, id FROM policies
    UNION
    SELECT b.policy_id, r.origin
    FROM reached r JOIN billed a ON a.policy_id = r.policy_id JOIN billed b ON b.trn_id = a.trn_id
    WHERE r.origin < b.policy_id
), members AS (
    SELECT policy_id, min(origin) AS cluster_id FROM reached GROUP BY policy_id
), dues AS (
    SELECT cluster_id, count(*) AS notes, sum(due_amount_lc) AS due
    FROM (SELECT DISTINCT cluster_id, trn_id, due_amount_lc FROM billed JOIN members USING (policy_id))
    GROUP BY cluster_id
)
SELECT policy_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       coalesce(notes, 0) AS debit_notes, coalesce(due, 0)::DECIMAL(28,5) AS due_lc
FROM members LEFT JOIN dues USING (cluster_id)
