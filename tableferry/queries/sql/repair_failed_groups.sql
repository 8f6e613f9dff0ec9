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
)
SELECT * EXCLUDE (s, d, group_key)
FROM grouped
QUALIFY (s = 1) = (sum(s - d) OVER (PARTITION BY pair_id, group_key) <> 0)
UNION ALL
SELECT * FROM destination_rows ANTI JOIN grouped USING (pair_id)
