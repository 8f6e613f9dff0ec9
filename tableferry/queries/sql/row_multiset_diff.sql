WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
), variants AS (
    SELECT * EXCLUDE (s, d), sum(s)::BIGINT AS s, sum(d)::BIGINT AS d FROM both_sides GROUP BY ALL
)
SELECT * EXCLUDE (s, d), s AS source_count, d AS destination_count FROM variants WHERE s <> d
