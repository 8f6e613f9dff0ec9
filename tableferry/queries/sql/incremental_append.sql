WITH newest AS (
    SELECT * FROM source_rows
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pair_id, record_id
        ORDER BY updated_at DESC NULLS LAST, date DESC NULLS LAST, market DESC NULLS LAST,
            status DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST,
            note DESC NULLS LAST) = 1
)
SELECT * FROM destination_rows
UNION ALL
SELECT * FROM newest ANTI JOIN destination_rows USING (pair_id, record_id)
