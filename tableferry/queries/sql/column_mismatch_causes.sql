WITH singles AS (
    SELECT side, pair_id, record_id,
        [date::VARCHAR, market, status, quantity::VARCHAR, amount::VARCHAR, note,
            updated_at::VARCHAR] AS texts
    FROM (SELECT 1 AS side, * FROM source_rows UNION ALL SELECT 2, * FROM destination_rows)
    QUALIFY count(*) OVER (PARTITION BY side, pair_id, record_id) = 1
), cells AS (
    SELECT pair_id, record_id, unnest(s.texts) AS a, unnest(d.texts) AS b,
        unnest(['date', 'market', 'status', 'quantity', 'amount', 'note', 'updated_at'])
            AS column_name
    FROM singles s JOIN singles d USING (pair_id, record_id)
    WHERE s.side = 1 AND d.side = 2
)
SELECT pair_id, column_name,
    CASE WHEN a IS NULL THEN 'null_at_source'
        WHEN b IS NULL THEN 'null_at_destination'
        WHEN trim(a, ' ') = trim(b, ' ') THEN 'spaces'
        WHEN nfc_normalize(a) = nfc_normalize(b) THEN 'unicode_form'
        WHEN lower(a) = lower(b) THEN 'case'
        WHEN column_name = 'updated_at' AND a[:19] = b[:19] THEN 'precision'
        ELSE 'other' END AS cause,
    count(*) AS n_records, min(record_id) AS first_record_id
FROM cells
WHERE a IS DISTINCT FROM b
GROUP BY ALL
