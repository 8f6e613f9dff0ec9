WITH ids AS (
    SELECT pair_id, record_id, d, coalesce(s, 1) AS s, record_id IS NOT NULL AS has_id
    FROM (SELECT pair_id, record_id, count(*) AS d FROM destination_rows GROUP BY ALL)
    LEFT JOIN (SELECT pair_id, record_id, count(*) AS s FROM source_rows GROUP BY ALL)
        USING (pair_id, record_id)
)
SELECT pair_id, count(record_id) AS n_keys, count(record_id) FILTER (d > 1) AS repeated_keys,
    coalesce(sum(d - s) FILTER (has_id AND d > s), 0)::BIGINT AS introduced_rows,
    coalesce(sum(least(d, s) - 1) FILTER (has_id), 0)::BIGINT AS inherited_rows,
    coalesce(sum(d) FILTER (NOT has_id), 0)::BIGINT AS keyless_rows,
    first(record_id ORDER BY d - s DESC, record_id) FILTER (has_id AND d > s) AS worst_record_id
FROM ids
GROUP BY pair_id
