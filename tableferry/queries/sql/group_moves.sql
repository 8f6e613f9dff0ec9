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
), singles AS (
    FROM grouped QUALIFY count(*) OVER (PARTITION BY s, pair_id, record_id) = 1
), moves AS (
    SELECT pair_id, a.group_key AS from_key, b.group_key AS to_key, count(*) AS n_records
    FROM singles a JOIN singles b USING (pair_id, record_id)
    WHERE a.s = 1 AND b.d = 1 AND a.group_key IS DISTINCT FROM b.group_key
    GROUP BY ALL
)
SELECT m.*, coalesce(o.n_records, 0) AS n_opposite
FROM moves m
LEFT JOIN moves o ON m.pair_id = o.pair_id
    AND m.from_key IS NOT DISTINCT FROM o.to_key AND m.to_key IS NOT DISTINCT FROM o.from_key
