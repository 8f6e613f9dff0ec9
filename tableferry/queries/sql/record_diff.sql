WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
), variants AS (
    SELECT * EXCLUDE (s, d), sum(s)::BIGINT AS s, sum(d)::BIGINT AS d FROM both_sides GROUP BY ALL
)
SELECT pair_id, record_id,
    CASE WHEN sum(d) = 0 THEN 'missing' WHEN sum(s) = 0 THEN 'extra'
        WHEN min(s) > 0 AND min(d) > 0 THEN 'repeats' ELSE 'changed' END AS kind,
    sum(s)::BIGINT AS source_count, sum(d)::BIGINT AS destination_count
FROM variants
WHERE record_id IS NOT NULL
GROUP BY pair_id, record_id
HAVING bool_or(s <> d)
