WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
), grouped AS (
    SELECT r.*,
        CASE lower(coalesce(group_column, 'date'))
            WHEN 'date' THEN date::VARCHAR WHEN 'market' THEN market
            WHEN 'status' THEN status ELSE quantity::VARCHAR
        END AS group_key
    FROM both_sides r JOIN transfer_specs USING (pair_id)
    WHERE lower(coalesce(group_column, 'date')) IN ('date', 'market', 'status', 'quantity')
), group_counts AS (
    SELECT pair_id, group_key, sum(s)::BIGINT AS s, sum(d)::BIGINT AS d FROM grouped GROUP BY ALL
)
SELECT a.pair_id, a.group_key, a.s AS source_count, b.d AS destination_count
FROM group_counts a
LEFT JOIN group_counts b ON a.pair_id = b.pair_id AND a.group_key = b.group_key AND b.d > 0
WHERE a.s > 0 AND a.s IS DISTINCT FROM b.d
