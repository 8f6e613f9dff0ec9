WITH versions AS (
    SELECT pair_id, 'source' AS side, version FROM source_history
    UNION ALL
    SELECT pair_id, 'destination', version FROM destination_history
), gaps AS (
    SELECT pair_id, side, version + 1 AS first_version,
        lead(version) OVER (PARTITION BY pair_id, side ORDER BY version) - 1 AS last_version
    FROM versions
)
SELECT *, last_version - first_version + 1 AS n_missing,
    (SELECT count(*) FROM versions v
     WHERE v.pair_id = g.pair_id AND v.side <> g.side
         AND v.version BETWEEN first_version AND last_version) AS n_on_other_side
FROM gaps g
WHERE last_version >= first_version
