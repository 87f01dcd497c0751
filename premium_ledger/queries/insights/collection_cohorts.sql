-- uses: numbered_policies
WITH members AS (
    SELECT date_trunc('month', effective_date)::DATE AS cohort,
           (SELECT min(created_at) FROM collections c
            WHERE c.status = 5 AND c.policy_number = p.policy_number) AS collected_at
    FROM numbered_policies p WHERE effective_date < DATE '2024-02-01'
), months AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort, DATE '2024-01-01')))::INT
                  AS months_since
    FROM members
)
SELECT cohort, months_since, count(*) AS policy_count,
       count(*) FILTER (collected_at < cohort + to_months(months_since + 1)) AS collected,
       collected / policy_count AS collected_share
FROM months GROUP BY cohort, months_since
