WITH snapshots AS (
    SELECT h.pair_id, h.version, a.rel_path, a.action, a.length
    FROM source_history h JOIN file_actions a ON a.pair_id = h.pair_id AND a.version <= h.version
    QUALIFY a.version = max(a.version) OVER (PARTITION BY h.pair_id, h.version, a.rel_path)
), broken AS (
    SELECT DISTINCT pair_id, version, true AS is_broken
    FROM snapshots s LEFT JOIN destination_manifest m USING (pair_id, rel_path)
    WHERE action = 'add' AND (m.length IS NULL OR m.length <> s.length)
)
SELECT pair_id, max(version) AS newest_version,
    max(version) FILTER (is_broken IS NULL) AS complete_version,
    count(*) FILTER (is_broken IS NULL) AS n_complete
FROM source_history LEFT JOIN broken USING (pair_id, version)
GROUP BY pair_id
