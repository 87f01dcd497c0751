SELECT agent_id, count(*) AS line_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM gl_lines WHERE agent_id IS NOT NULL
GROUP BY agent_id
QUALIFY line_estimate * 50 >= total_lines
