-- The lowest-id policy of each number among those that insure something.
SELECT * FROM policies WHERE len(subjects) > 0
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY id) = 1
