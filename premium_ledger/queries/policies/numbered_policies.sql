-- The lowest-id policy of each number.
SELECT * FROM policies
WHERE policy_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY id) = 1
