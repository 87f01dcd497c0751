WITH reached AS (
    SELECT id, period, entry.status, min(entry.created_at) AS moment
    FROM (SELECT id, date_trunc('month', created_at)::DATE AS period, unnest(history) AS entry
          FROM collections)
    WHERE entry.status IS NOT NULL AND entry.created_at IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT period, status AS from_status, lead(status) OVER trail AS to_status,
           floor((epoch_us(lead(moment) OVER trail) - epoch_us(moment)) / 1e6)::BIGINT AS seconds
    FROM reached WINDOW trail AS (PARTITION BY id ORDER BY status)
    QUALIFY to_status IS NOT NULL
)
SELECT period, from_status, to_status, count(*) AS step_count, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(step_count + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(95 * step_count + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds
FROM steps GROUP BY period, from_status, to_status
