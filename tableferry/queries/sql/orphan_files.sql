WITH last_actions AS (
    SELECT * FROM file_actions QUALIFY version = max(version) OVER (PARTITION BY pair_id, rel_path)
)
SELECT pair_id, rel_path, m.length, if(action IS NULL, 'unknown_to_log', 'removed') AS reason,
    version AS removed_version,
    EXISTS (FROM source_manifest s WHERE s.pair_id = m.pair_id AND s.rel_path = m.rel_path)
        AS still_at_source
FROM destination_manifest m LEFT JOIN last_actions USING (pair_id, rel_path)
WHERE action IS DISTINCT FROM 'add'
    AND NOT contains('/' || rel_path, '/_') AND NOT contains('/' || rel_path, '/.')
