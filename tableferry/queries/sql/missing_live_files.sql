WITH last_actions AS (
    SELECT * FROM file_actions QUALIFY version = max(version) OVER (PARTITION BY pair_id, rel_path)
)
SELECT pair_id, rel_path, if(m.length IS NULL, 'absent', 'wrong_length') AS problem,
    version AS added_version, a.length AS expected_length, m.length AS found_length,
    EXISTS (FROM destination_history h WHERE h.pair_id = a.pair_id AND h.version = a.version)
        AS commit_copied
FROM last_actions a LEFT JOIN destination_manifest m USING (pair_id, rel_path)
WHERE action = 'add' AND (m.length IS NULL OR m.length <> a.length)
