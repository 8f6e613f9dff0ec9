WITH newest AS (
    SELECT * FROM source_rows
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pair_id, record_id
        ORDER BY updated_at DESC NULLS LAST, date DESC NULLS LAST, market DESC NULLS LAST,
            status DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST,
            note DESC NULLS LAST) = 1
), merged AS (
    FROM newest n
    WHERE NOT EXISTS (
        FROM destination_rows d
        WHERE d.pair_id = n.pair_id AND d.record_id = n.record_id
            AND (n.updated_at IS NULL OR d.updated_at >= n.updated_at))
)
SELECT * FROM destination_rows ANTI JOIN merged USING (pair_id, record_id)
UNION ALL
SELECT * FROM merged
