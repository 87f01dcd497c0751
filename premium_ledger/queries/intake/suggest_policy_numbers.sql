-- Compares every pair. Two texts are one edit apart if their common start and common end together
-- cover all but one character of the longer one.
WITH typed AS (
    SELECT DISTINCT policy_number,
           translate(policy_number, 'abcdefghijklmnopqrstuvwxyz-', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ/') AS a
    FROM staging ANTI JOIN policies USING (policy_number)
), known AS (
    SELECT DISTINCT policy_number AS candidate,
           translate(policy_number, 'abcdefghijklmnopqrstuvwxyz-', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ/') AS b
    FROM policies
), near AS (
    SELECT policy_number, candidate, (a <> b)::INT AS distance
    FROM (SELECT *, greatest(length(a), length(b)) AS longer
          FROM typed JOIN known ON abs(length(a) - length(b)) <= 1)
    WHERE a = b OR list_bool_or([
        left(a, i) = left(b, i) AND right(a, longer - 1 - i) = right(b, longer - 1 - i)
        FOR i IN range(longer)])
    QUALIFY distance = min(distance) OVER (PARTITION BY policy_number)
)
SELECT policy_number, min(distance) AS distance, count(candidate) AS candidates,
       min(candidate) AS suggestion
FROM typed LEFT JOIN near USING (policy_number)
GROUP BY policy_number
