-- Visits every single day of each group of rules.
WITH covered AS (
    SELECT {cpc_id: cpc_id, account_code: account_code, agent_id: agent_id, comm_type: comm_type} AS g,
           unnest(generate_series(from_day, to_day)) AS day
    FROM (SELECT DISTINCT * FROM commission_rules)
    WHERE from_day <= to_day AND cpc_id IS NOT NULL AND account_code IS NOT NULL
      AND comm_type IS NOT NULL AND percentage IS NOT NULL
), problems AS (
    SELECT g, day, if(bands IS NULL, 'GAP', 'OVERLAP') AS problem
    FROM (SELECT g, unnest(generate_series(min(day), max(day))) AS day FROM covered GROUP BY g)
    LEFT JOIN (SELECT g, day, count(*) AS bands FROM covered GROUP BY ALL) USING (g, day)
    WHERE bands IS DISTINCT FROM 1
)
SELECT g.cpc_id, g.account_code, g.agent_id, g.comm_type, min(day)::INT AS first_day,
       max(day)::INT AS last_day, problem
FROM (SELECT *, day - row_number() OVER (PARTITION BY g, problem ORDER BY day) AS run FROM problems)
GROUP BY g, problem, run
