WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
)
SELECT pair_id, date, sum(s)::BIGINT AS source_count, sum(d)::BIGINT AS destination_count,
    sum(s) = sum(d) AS is_match, max(updated_at) AS newest_update
FROM both_sides
GROUP BY pair_id, date
