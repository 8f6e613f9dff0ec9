WITH marked AS (
    SELECT *, old_mark IS NULL OR coalesce(updated_at > old_mark, false) AS taken
    FROM source_rows
    LEFT JOIN (SELECT pair_id, max(updated_at) AS old_mark FROM destination_rows GROUP BY ALL)
        USING (pair_id)
), covered AS (
    SELECT pair_id, record_id, true AS is_covered FROM destination_rows
    UNION
    SELECT pair_id, record_id, true FROM marked WHERE taken
)
SELECT pair_id, old_mark, coalesce(max(updated_at) FILTER (taken), old_mark) AS new_mark,
    count(*) FILTER (taken) AS increment_rows,
    count(record_id) FILTER (NOT taken AND is_covered IS NULL) AS missed_rows
FROM marked LEFT JOIN covered USING (pair_id, record_id)
GROUP BY pair_id, old_mark
