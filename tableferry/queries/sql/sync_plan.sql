SELECT pair_id, rel_path,
    CASE WHEN d.mtime IS NULL THEN 'copy_missing' WHEN s.mtime IS NULL THEN 'extra'
        WHEN s.mtime > d.mtime THEN 'copy_newer' ELSE 'skip' END AS action,
    s.length AS source_length, d.length AS destination_length,
    if(action IN ('copy_missing', 'copy_newer'), s.length, 0) AS bytes_to_copy
FROM source_manifest s FULL JOIN destination_manifest d USING (pair_id, rel_path)
