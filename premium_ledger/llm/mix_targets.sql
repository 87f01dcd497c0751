-- The sizes and targets of source_mix: cap the sources that are over, share the rest anew, and repeat.
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels(per_weight) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (sum(source_size) - sum(if(3 * source_size < weight * per_weight, 3 * source_size, 0)))
        / sum(if(3 * source_size < weight * per_weight, 0, weight))
    FROM sources, levels GROUP BY per_weight
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
